"""Secret scanning with a ledger of contents, so that nothing is scanned twice.

Every version of every file or document is named by the SHA-256 of its text, its blob. The ledger
remembers which rule, in which version, has been run over which blob and what it found. A run
scans only the pairs of blob and rule version that the ledger lacks, then joins the findings back to
all rows that hold a blob. New rules, changed rules and copies under other names cost no more than
the work that is really new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.rows import packed, unpacked
from cadenza.workspace import checkpoint_root


@dataclass(frozen=True)
class Rule:
    """What to look for. Matches are leftmost and do not overlap; those with a short ``group`` are dropped.

    A text can only hold a finding if ``hint`` matches it; that spares most texts the search for places.
    """

    name: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str | None = None

    @property
    def key(self) -> str:
        return f"{self.name}:{self.version}"


#: In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, r"(?i)(password|passwd|secret|token|api_?key)"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end of each finding in ``text``, in characters; the end is exclusive.

    The text between the matches and the matches themselves give the places by their lengths.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("value"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + part["gap"]
        end = begin + F.coalesce(part["match"], F.lit(0))
        new = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.concat(seen["found"], new)).otherwise(seen["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda x: x["found"])
    return F.when(text.rlike(rule.hint or rule.pattern), found).otherwise(F.array().cast(SPANS))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``blob``, ``rule`` (name:version) and ``spans`` of all scans so far; empty for a new ledger."""
    try:
        return spark.read.schema(f"blob string, rule string, spans {SPANS}").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, rule string, spans {SPANS}")


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of ``texts`` (``text``) and append it.

    Equal texts are brought down to one before they are moved and scanned. If a run is cut off and
    repeated, a pair may be in the ledger twice, with the same findings.
    """
    spark = texts.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = texts.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    keys = [x.key for x in rules]
    seen = read_ledger(spark, ledger).where(F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    new = blobs.join(seen, "blob", "left").where(F.size(F.coalesce("seen", F.array().cast("array<string>"))) < len(keys))
    known = lambda rule: F.coalesce(F.array_contains("seen", rule.key), F.lit(False))
    scans = F.array(*(F.when(~known(x), F.struct(F.lit(x.key).alias("rule"), spans(F.col("text"), x).alias("spans"))) for x in rules))
    found = new.select("blob", F.explode(scans).alias("scan")).where("scan is not null").select("blob", "scan.rule", "scan.spans")
    found.write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``versions`` and ``findings``: kind, start and end of each secret in its ``text``.

    A column ``findings`` of the table itself is replaced.

    ``versions`` has ``text`` and may hold any number of rows per document or path, also equal ones. A
    null text counts as empty. ``ledger`` is a folder that may have been used before. Findings are
    ordered by start, then by the order of ``rules``.
    """
    checkpoint_root(versions.sparkSession)
    scan_unseen(versions.select("text"), ledger, rules)
    order = F.element_at(F.create_map(*(F.lit(y) for i, x in enumerate(rules) for y in (x.key, i))), F.col("rule"))
    place = F.explode("spans").alias("span")
    each = read_ledger(versions.sparkSession, ledger).where(F.col("rule").isin([x.key for x in rules])).select("blob", "rule", place)
    one = F.struct("span.start", order.alias("order"), F.split_part("rule", F.lit(":"), F.lit(1)).alias("kind"), "span.end")
    by_blob = each.groupBy("blob").agg(F.array_sort(F.collect_set(one)).alias("findings"))
    named = versions.select(packed(versions), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    shown = F.transform("findings", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return named.join(by_blob, "blob", "left").select(*unpacked(versions, "findings"), F.coalesce(shown, empty).alias("findings"))
