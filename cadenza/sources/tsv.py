"""TAB-separated text: the log format plays arrive in, and the one-file report format.

Only a line feed ends a line of a log, and one final carriage return is not part of it. Lines go
through Spark's CSV parser with a fixed schema and its permissive defaults: short lines are padded with
NULLs, extra fields dropped, empty fields NULL; a field that starts with a double quote is quoted (TABs
inside stay, an unclosed quote swallows the rest of the line) and a quote inside an unquoted field stays
literally. Blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import PLAYS_SCHEMA

#: For readers of text files: carriage returns and other separators stay in the line.
LINES = {"lineSep": "\n", "recursiveFileLookup": "true"}


def line_body(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_line(body: Column, schema: T.StructType = PLAYS_SCHEMA) -> Column:
    """The fields of a line as a struct, bound by position."""
    return F.from_csv(body, schema.simpleString()[len("struct<") : -1].replace(":", " "), {"sep": "\t", "mode": "PERMISSIVE"})


def parse_lines(lines: DataFrame, *columns: str | Column, schema: T.StructType = PLAYS_SCHEMA) -> DataFrame:
    """The fields of every line in ``value`` that is not blank, after ``columns``."""
    bodies = lines.select(*columns, line_body(F.col("value")).alias("_body")).where("_body != ''")
    others = [c for c in bodies.columns if c != "_body"]
    return bodies.select(*others, parse_line(F.col("_body"), schema).alias("_fields")).select(*others, "_fields.*")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType = PLAYS_SCHEMA) -> DataFrame:
    """Headerless TAB-separated files under ``path`` (searched recursively), bound by position."""
    return parse_lines(spark.read.options(**LINES).text(path), schema=schema)


def write_tsv_report(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Replace ``path`` with uncompressed TAB-separated part files with a header: exactly one by default.

    Spark's writer trims values, writes NULL as an empty field and an empty string as two
    double quotes, and quotes a value holding a TAB or a double quote. One file is meant for
    small results, as one task writes it; set ``one_file`` to false for results of any size.
    """
    _report_writer(df.coalesce(1) if one_file else df).csv(path)


def write_tsv_reports(df: DataFrame, path: str, key: str, *order: str) -> None:
    """Replace ``path`` with one report per value of ``key``, each a single file in a folder ``key=value``.

    The rows of a report are written by one task, in the given order; reports are spread over tasks.
    """
    together = df.repartition(key).sortWithinPartitions(key, *order).drop(*order)
    _report_writer(together).partitionBy(key).csv(path)


def _report_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(sep="\t", header="true", compression="none", lineSep="\n", extension="tsv", maxRecordsPerFile="0")


def read_tsv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_tsv_report`` back with its schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "true").csv(path)
