"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, or at the end the
packed sequences. ``run`` writes every stage's result as Parquet and reads it back for the next one. Columns other
than those of documents pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import line_runs, near_duplicates, packing, queries, raking
from cadenza.llm.shipping import ship_package
from cadenza.workspace import run_folder


def _carried(docs: DataFrame) -> DataFrame:
    """What the operators work on, with the whole document beside it, so that no column meets one of theirs."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "source", "lang")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model expects to be good; null and empty texts are graded like any other."""
    return queries.graded(spark, folder, _carried(docs)).where("kept").select("document.*")


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; what is left empty by that goes."""
    ship_package(spark)
    left = line_runs.remove_repeated_lines(docs.withColumn("n_chars", F.length("text")))
    emptied = (F.col("n_chars") > 0) & (F.length(F.trim("text")) == 0)
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, by sets of five-word shingles."""
    ship_package(spark)
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    others = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    ship_package(spark)
    return raking.mix(_carried(docs)).where("selected").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024 tokens: one row per piece of a document, with its place."""
    ship_package(spark)
    return packing.pack(docs, queries.tokenizer("byte_bpe_50k.json"), queries.END_ID, capacity=1024)


STAGES = [
    ("quality", good_documents),
    ("line runs", new_lines),
    ("near duplicates", one_of_each),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    out = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
