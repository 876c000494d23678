"""Data quality and staging jobs: contracts, audits, quarantine and date-partitioned staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import day_of, epoch_seconds, parse_play_time
from cadenza.operators.contracts import contract_report
from cadenza.operators.sequences import with_next
from cadenza.plans.session_analyses import load_plays
from cadenza.plans.sql_common import PLAY_TIME, TIMED
from cadenza.sources.tables import PLAYS_COLUMNS, read_table
from cadenza.sources.tsv import line_body
from cadenza.workspace import run_folder

# The strict contract for staged plays: the time is a real timestamp and a play needs a user
# and a title.
STRICT_PLAYS_CONTRACT = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("artist_id", T.StringType(), True),
        T.StructField("artist_name", T.StringType(), True),
        T.StructField("track_id", T.StringType(), True),
        T.StructField("track_name", T.StringType(), False),
    ]
)

_CHECKED = ", ".join(f'"{c}"' for c in PLAYS_COLUMNS)

VALIDATE_LISTEN_CONTRACT_SQL = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS column_name, {i} AS position, '{f.dataType.simpleString()}' AS expected_type,
       'string' AS found_type, 'TYPE MISMATCH' AS verdict, count(*) FILTER (WHERE "{f.name}" IS NULL) AS null_rows,
       {("count(*) FILTER (WHERE " + '"timestamp"' + " IS NOT NULL AND (" + PLAY_TIME + ") IS NULL)") if f.name == "timestamp" else "CAST(0 AS BIGINT)"}
       AS uncastable_rows FROM listens"""
    for i, f in enumerate(STRICT_PLAYS_CONTRACT.fields, start=1)
)


def validate_listen_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and NULL / uncastable row counts of the staged plays against the strict contract.

    The time column converts by the play-time rule; ``require_contract`` is the raising gate.
    """
    plays = read_table(spark, folder, "listens")
    return contract_report(plays, STRICT_PLAYS_CONTRACT, {"timestamp": parse_play_time})


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_REGISTERED_PATTERN = rf"^({_MONTHS}) \d{{1,2}}, \d{{4}}$"

LISTENER_PROFILE_AUDIT_SQL = f"""
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows,
       count(user_id) - count(DISTINCT user_id) AS invalid_rows FROM listeners
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL),
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('m', 'f')) FROM listeners
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL),
       count(*) FILTER (WHERE age IS NOT NULL AND (age < 10 OR age > 100)) FROM listeners
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL),
       count(*) FILTER (WHERE country IS NOT NULL AND regexp_matches(country, '^\\s|\\s$')) FROM listeners
UNION ALL SELECT 'registered', count(*) FILTER (WHERE registered IS NULL),
       count(*) FILTER (WHERE registered IS NOT NULL AND NOT (regexp_matches(registered, '{_REGISTERED_PATTERN}')
                        AND try_strptime(registered, '%b %d, %Y') IS NOT NULL)) FROM listeners"""


def listener_profile_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile column: NULL rows and rows breaking its rule, in one aggregate pass."""
    people = read_table(spark, folder, "listeners")
    real_date = F.col("registered").rlike(_REGISTERED_PATTERN) & F.try_to_date(
        F.col("registered"), "MMM d, yyyy"
    ).isNotNull()
    rules = {
        "gender": ~F.col("gender").isin("m", "f"),
        "age": (F.col("age") < 10) | (F.col("age") > 100),
        "country": F.col("country").rlike(r"^\s|\s$"),
        "registered": ~real_date,
    }
    aggs = [
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_user_id"),
        (F.count("user_id") - F.countDistinct("user_id")).alias("i_user_id"),
    ]
    for name, broken in rules.items():
        aggs += [
            F.count(F.when(F.col(name).isNull(), 1)).alias(f"n_{name}"),
            F.count(F.when(F.col(name).isNotNull() & broken, 1)).alias(f"i_{name}"),
        ]
    columns = ["user_id", *rules]
    report = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").cast("long").alias("null_rows"),
                F.col(f"i_{c}").cast("long").alias("invalid_rows"),
            )
            for c in columns
        ]
    )
    return people.agg(*aggs).select(F.inline(report))


def _blank(name: str) -> F.Column:
    """NULL, empty or only white space."""
    return F.col(name).isNull() | (F.trim(F.regexp_replace(F.col(name), r"\s", " ")) == "")


def quarantine_reason(plays: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a play breaks, NULL for a usable play."""
    blank = _blank
    reason = (
        F.when(blank("user_id"), "missing_user")
        .when(parse_play_time("timestamp").isNull(), "bad_time")
        .when(blank("track_name"), "missing_track")
    )
    return plays.withColumn("reason", reason)


QUARANTINE_BAD_LISTENS_SQL = f"""SELECT {_CHECKED},
  CASE WHEN user_id IS NULL OR trim(regexp_replace(user_id, '\\s', ' ', 'g')) = '' THEN 'missing_user'
       WHEN ({PLAY_TIME}) IS NULL THEN 'bad_time'
       WHEN track_name IS NULL OR trim(regexp_replace(track_name, '\\s', ' ', 'g')) = '' THEN 'missing_track' END AS reason
FROM listens"""


def quarantine_bad_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Split plays into a clean table and a quarantine table (with the reason); return both.

    Both tables are written in one job: the reason is computed once, the rows are cached for
    the two writes, and the union of what was written is read back.
    """
    tagged = quarantine_reason(read_table(spark, folder, "listens").select(*PLAYS_COLUMNS))
    root = run_folder(spark, "quarantine")
    tagged = tagged.persist()
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{root}/clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantined")
    tagged.unpersist()
    clean = spark.read.parquet(f"{root}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{root}/quarantined"))


def stage_by_day(plays: DataFrame, path: str) -> None:
    """Write plays partitioned by ``play_date`` (UTC date of the play time; NULL partition for
    unparseable times). Only the dates present in ``plays`` are replaced."""
    staged = plays.select(*PLAYS_COLUMNS).withColumn("play_date", day_of(epoch_seconds(parse_play_time("timestamp"))))
    # REBALANCE lets adaptive execution split a busy date over several tasks and pack quiet
    # dates together, so file sizes follow the advisory partition size, not the calendar.
    (
        staged.hint("rebalance", "play_date")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("play_date")
        .parquet(path)
    )


STAGE_LISTENS_BY_DAY_SQL = f"SELECT {_CHECKED}, CAST(({PLAY_TIME}) AS DATE) AS play_date FROM listens"


def stage_listens_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the play log partitioned by play date and return the table read back."""
    path = run_folder(spark, "plays_by_day")
    stage_by_day(read_table(spark, folder, "listens"), path)
    return spark.read.parquet(path)


IDLE_GAP_HISTOGRAM_SQL = (
    "WITH "
    + TIMED
    + """, d AS (SELECT DISTINCT user_id, sec FROM secs WHERE sec IS NOT NULL),
g AS (SELECT lead(sec) OVER (PARTITION BY user_id ORDER BY sec) - sec AS gap FROM d)
SELECT CAST(least(floor(gap / 60), 1440) AS INTEGER) AS bucket_minutes, count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY 1"""
)


def idle_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a user's consecutive distinct play seconds, in whole minutes (capped at 1440)."""
    plays = load_plays(spark, folder).where(F.col("play_time").isNotNull())
    seconds = plays.select(
        F.coalesce(F.col("user_id"), F.lit("")).alias("user_key"),
        F.col("user_id").isNull().alias("user_null"),
        F.timestamp_seconds(epoch_seconds("play_time")).alias("t"),
    ).distinct()
    linked = with_next(seconds, ["user_key", "user_null"], "t", []).where(F.col("next_t").isNotNull())
    gap = F.unix_seconds("next_t") - F.unix_seconds("t")
    bucket = F.least(F.floor(gap / 60), F.lit(1440)).cast("int")
    return linked.groupBy(bucket.alias("bucket_minutes")).agg(F.count(F.lit(1)).alias("gaps"))


RAGGED_LINE_AUDIT_SQL = """WITH l AS (
  SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body FROM listen_lines
)
SELECT CAST(length(body) - length(replace(body, chr(9), '')) + 1 AS INTEGER) AS field_count, count(*) AS n_lines,
       length(body) - length(replace(body, chr(9), '')) + 1 = 6 AS matches_contract
FROM l WHERE body <> '' GROUP BY 1, 3"""


def field_count(body: F.Column) -> F.Column:
    """1 + the number of TAB characters, quotes ignored."""
    return (F.length(body) - F.length(F.regexp_replace(body, "\t", "")) + 1).cast("int")


def ragged_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines by number of TAB-separated fields; only six fields match the layout."""
    lines = read_table(spark, folder, "listen_lines").select(line_body(F.col("line")).alias("body"))
    counted = lines.where(F.col("body") != "").groupBy(field_count(F.col("body")).alias("field_count"))
    return counted.agg(F.count(F.lit(1)).alias("n_lines")).withColumn(
        "matches_contract", F.col("field_count") == 6
    )
