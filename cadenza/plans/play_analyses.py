"""Analyses of individual plays: counts, duplicates, the catalog, calendars and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ranking import asc, desc, number_rows, top_k_per_group
from cadenza.functions.text import title_key, trim_space
from cadenza.functions.time import day_of, epoch_seconds, hour_of_day, minute_start, month_start, week_start, weekday_of
from cadenza.operators.catalog import attach_catalog, match_catalog
from cadenza.operators.sessions import with_play_time
from cadenza.plans.session_analyses import load_plays
from cadenza.plans.sql_common import TIMED
from cadenza.sources.tables import PLAYS_COLUMNS, read_table

_SIX = ", ".join(f'"{c}"' if c == "timestamp" else c for c in PLAYS_COLUMNS)


def _count() -> F.Column:
    return F.count(F.lit(1))


# --- counts and duplicates ---------------------------------------------------------------

TRACK_PLAY_COUNTS_SQL = 'SELECT track_name, count(*) AS "count" FROM listens GROUP BY track_name'


def track_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per exact title over the whole log; NULL is one title."""
    return read_table(spark, folder, "listens").groupBy("track_name").agg(_count().alias("count"))


DEDUPE_LISTENS_SQL = f"SELECT DISTINCT {_SIX} FROM listens"


def dedupe_listens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the six play columns (NULL equals NULL)."""
    return read_table(spark, folder, "listens").select(*PLAYS_COLUMNS).distinct()


DUPLICATE_LISTEN_GROUPS_SQL = f"SELECT {_SIX}, count(*) AS copies FROM listens GROUP BY ALL HAVING count(*) >= 2"


def duplicate_listen_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Play rows that occur more than once, with their number of copies."""
    groups = read_table(spark, folder, "listens").groupBy(*PLAYS_COLUMNS).agg(_count().alias("copies"))
    return groups.where(F.col("copies") >= 2)


# --- artists and the catalog ----------------------------------------------------------------

ARTIST_REACH_SQL = """SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT track_id) AS tracks FROM listens WHERE artist_id IS NOT NULL GROUP BY artist_id"""


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist id: plays, distinct listeners and distinct track ids."""
    plays = read_table(spark, folder, "listens").where(F.col("artist_id").isNotNull())
    return plays.groupBy("artist_id").agg(
        _count().alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("track_id").alias("tracks"),
    )


ARTIST_NAME_VARIANTS_SQL = """WITH n AS (
  SELECT artist_id, artist_name, count(*) AS c FROM listens
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2
)
SELECT artist_id, count(*) AS spellings, sum(c) AS plays, arg_min(artist_name, (-c, artist_name)) AS top_name
FROM n GROUP BY artist_id HAVING count(*) >= 2"""


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids logged under two or more spellings, with the most played spelling."""
    plays = read_table(spark, folder, "listens").where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    names = plays.groupBy("artist_id", "artist_name").agg(_count().alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("artist_name").alias("name")))
    out = names.groupBy("artist_id").agg(
        _count().alias("spellings"), F.sum("c").cast("long").alias("plays"), best.alias("best")
    )
    return out.where(F.col("spellings") >= 2).select("artist_id", "spellings", "plays", F.col("best.name").alias("top_name"))


CATALOG_ORPHANS_SQL = """SELECT l.track_id, count(*) AS plays, count(DISTINCT l.user_id) AS listeners,
       count(DISTINCT l.track_name) AS names
FROM listens l WHERE l.track_id IS NOT NULL AND l.track_id NOT IN (SELECT track_id FROM tracks)
GROUP BY l.track_id"""


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Logged track ids unknown to the catalog, with plays, listeners and distinct titles."""
    plays = read_table(spark, folder, "listens").where(F.col("track_id").isNotNull())
    # Pre-aggregate per (id, user, title) before meeting the catalog, so only distinct triples move.
    per = plays.groupBy("track_id", "user_id", "track_name").agg(_count().alias("c"))
    orphans = per.join(read_table(spark, folder, "tracks").select("track_id"), "track_id", "left_anti")
    return orphans.groupBy("track_id").agg(
        F.sum("c").cast("long").alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("track_name").alias("names"),
    )


CATALOG_TRACK_POPULARITY_SQL = """SELECT t.track_id, t.track_name, t.artist_name,
       count(l.track_id) AS plays, count(DISTINCT l.user_id) AS listeners
FROM tracks t LEFT JOIN listens l ON l.track_id = t.track_id
GROUP BY t.track_id, t.track_name, t.artist_name"""


def catalog_track_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners of every catalog track, 0 for tracks never played."""
    plays = read_table(spark, folder, "listens").where(F.col("track_id").isNotNull())
    per_track = plays.groupBy("track_id").agg(_count().alias("plays"), F.countDistinct("user_id").alias("listeners"))
    tracks = read_table(spark, folder, "tracks").select("track_id", "track_name", "artist_name")
    return tracks.join(per_track, "track_id", "left").select(
        "track_id",
        "track_name",
        "artist_name",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
    )


ENRICH_LISTENS_SQL = f"""SELECT {", ".join("l." + c for c in _SIX.split(", "))},
       t.track_name AS catalog_track_name, t.artist_name AS catalog_artist_name, t.track_id IS NOT NULL AS in_catalog
FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id"""


def enrich_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with the catalog's canonical title and artist (NULL when unknown)."""
    plays = read_table(spark, folder, "listens")
    catalog = read_table(spark, folder, "tracks").select(
        "track_id",
        F.col("track_name").alias("catalog_track_name"),
        F.col("artist_name").alias("catalog_artist_name"),
        F.lit(True).alias("in_catalog"),
    )
    joined = attach_catalog(plays, catalog)
    return joined.select(
        *PLAYS_COLUMNS,
        "catalog_track_name",
        "catalog_artist_name",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


MATCH_PLAYS_TO_CATALOG_SQL = f"""WITH names AS (
  SELECT lower(trim(nfc_normalize(artist_name), ' \t\n\r')) AS artist, lower(trim(nfc_normalize(track_name), ' \t\n\r')) AS title,
         count(*) AS n, min(track_id) AS track_id FROM tracks GROUP BY 1, 2
)
SELECT {", ".join("l." + c for c in _SIX.split(", "))},
       CASE WHEN t.track_id IS NOT NULL THEN t.track_id WHEN n.n = 1 THEN n.track_id END AS catalog_track_id,
       CASE WHEN t.track_id IS NOT NULL THEN 'id' WHEN n.n = 1 THEN 'name' WHEN n.n > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
LEFT JOIN names n ON lower(trim(nfc_normalize(l.artist_name), ' \t\n\r')) = n.artist
                 AND lower(trim(nfc_normalize(l.track_name), ' \t\n\r')) = n.title"""


def match_plays_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with its catalog track, found by id or else by artist and title, and how it was found."""
    plays = read_table(spark, folder, "listens").select(*PLAYS_COLUMNS)
    return match_catalog(plays, read_table(spark, folder, "tracks"))


TRACK_NAME_VARIANTS_SQL = """SELECT l.track_id, l.track_name AS logged_name, t.track_name AS catalog_name,
       count(*) AS plays,
       lower(trim(nfc_normalize(l.track_name))) = lower(trim(nfc_normalize(t.track_name))) AS cosmetic
FROM listens l JOIN tracks t ON l.track_id = t.track_id
WHERE l.track_name IS NOT NULL AND l.track_name <> t.track_name
GROUP BY 1, 2, 3"""


def track_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Logged titles differing from the catalog title of their track id; cosmetic when only
    case, outer spaces or Unicode form differ."""
    plays = read_table(spark, folder, "listens").where(F.col("track_id").isNotNull() & F.col("track_name").isNotNull())
    per = plays.groupBy("track_id", F.col("track_name").alias("logged_name")).agg(_count().alias("plays"))
    catalog = read_table(spark, folder, "tracks").select("track_id", F.col("track_name").alias("catalog_name"))
    differing = attach_catalog(per, catalog).where(
        F.col("catalog_name").isNotNull() & (F.col("logged_name") != F.col("catalog_name"))
    )
    return differing.select(
        "track_id",
        "logged_name",
        "catalog_name",
        "plays",
        (title_key("logged_name") == title_key("catalog_name")).alias("cosmetic"),
    )


NORMALIZED_TRACK_COUNTS_SQL = """SELECT lower(trim(nfc_normalize(track_name))) AS title_key, count(*) AS plays,
       count(DISTINCT track_name) AS spellings
FROM listens WHERE track_name IS NOT NULL GROUP BY 1"""


def normalized_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per title key (NFC, trimmed, lower-cased) and the exact spellings behind it.

    The key is computed once per distinct exact title, after the plays are counted.
    """
    plays = read_table(spark, folder, "listens").where(F.col("track_name").isNotNull())
    exact = plays.groupBy("track_name").agg(_count().alias("c"))
    keyed = exact.withColumn("title_key", title_key("track_name"))
    return keyed.groupBy("title_key").agg(F.sum("c").cast("long").alias("plays"), _count().alias("spellings"))


# --- per user -------------------------------------------------------------------------------------

TOP_TRACKS_PER_USER_SQL = """SELECT user_id, CAST(rank AS INTEGER) AS rank, track_name, plays FROM (
  SELECT user_id, track_name, count(*) AS plays,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_name) AS rank
  FROM listens WHERE user_id IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5"""


def top_tracks_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's five most played titles, ranked 1-5 (ties by title)."""
    plays = read_table(spark, folder, "listens").where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    counts = plays.groupBy("user_id", "track_name").agg(_count().alias("plays"))
    ranked = top_k_per_group(counts, ["user_id"], [desc("plays"), asc("track_name")], 5)
    return ranked.select("user_id", F.col("rank").cast("int"), "track_name", "plays")


ARTIST_LOYALTY_SQL = """WITH a AS (
  SELECT user_id, artist_name, count(*) AS c FROM listens WHERE user_id IS NOT NULL GROUP BY 1, 2
), tot AS (SELECT user_id, sum(c) AS total_plays FROM a GROUP BY 1),
best AS (
  SELECT user_id, arg_min(artist_name, (-c, artist_name)) AS top_artist, max(c) AS top_plays
  FROM a WHERE artist_name IS NOT NULL GROUP BY 1
)
SELECT b.user_id, b.top_artist, b.top_plays, CAST(t.total_plays AS BIGINT) AS total_plays,
       b.top_plays / t.total_plays AS share
FROM best b JOIN tot t USING (user_id)"""


def artist_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most played artist name and its share of all their plays."""
    plays = read_table(spark, folder, "listens").where(F.col("user_id").isNotNull())
    per = plays.groupBy("user_id", "artist_name").agg(_count().alias("c"))
    named = F.when(F.col("artist_name").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("artist_name").alias("name")))
    out = per.groupBy("user_id").agg(F.sum("c").cast("long").alias("total_plays"), F.min(named).alias("best"))
    return out.where(F.col("best").isNotNull()).select(
        "user_id",
        F.col("best.name").alias("top_artist"),
        (-F.col("best.neg")).alias("top_plays"),
        "total_plays",
        ((-F.col("best.neg")) / F.col("total_plays")).alias("share"),
    )


COUNTRY_TOP_TRACKS_SQL = """WITH people AS (
  SELECT DISTINCT user_id, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country FROM listeners
), c AS (
  SELECT p.country, l.track_name, count(*) AS plays
  FROM listens l LEFT JOIN people p ON l.user_id = p.user_id
  WHERE l.track_name IS NOT NULL GROUP BY 1, 2
)
SELECT country, CAST(rank AS INTEGER) AS rank, track_name, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY plays DESC, track_name) AS rank FROM c
) WHERE rank <= 5"""


def _people(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listener (repeated profile rows are identical copies)."""
    return read_table(spark, folder, "listeners").dropDuplicates(["user_id"])


def listener_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listener with ``country`` (trimmed) and ``gender``, both in lower case."""
    return _people(spark, folder).select("user_id", F.lower(trim_space(F.col("country"))).alias("country"), F.lower("gender").alias("gender"))


def country_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played titles among listeners of each country (NULL: unknown country)."""
    plays = read_table(spark, folder, "listens").where(F.col("track_name").isNotNull())
    per_user = plays.groupBy("user_id", "track_name").agg(_count().alias("c"))
    people = _people(spark, folder).select("user_id", F.lower(trim_space(F.col("country"))).alias("country"))
    joined = per_user.join(people, "user_id", "left")
    counts = joined.groupBy("country", "track_name").agg(F.sum("c").cast("long").alias("plays"))
    ranked = top_k_per_group(counts, ["country"], [desc("plays"), asc("track_name")], 5)
    return ranked.select("country", F.col("rank").cast("int"), "track_name", "plays")


UNHEARD_POPULAR_TRACKS_SQL = """WITH pop AS (
  SELECT track_name, count(*) AS plays, row_number() OVER (ORDER BY count(*) DESC, track_name) AS g
  FROM listens WHERE track_name IS NOT NULL GROUP BY 1
), users AS (SELECT DISTINCT user_id FROM listens WHERE user_id IS NOT NULL),
heard AS (SELECT DISTINCT user_id, track_name FROM listens WHERE user_id IS NOT NULL AND track_name IS NOT NULL),
cand AS (
  SELECT u.user_id, p.track_name, p.plays, p.g FROM users u, pop p
  WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_id = u.user_id AND h.track_name = p.track_name)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, track_name, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY g) AS rank FROM cand
) WHERE rank <= 10"""

UNHEARD_BROADCAST_ROWS = 2_000_000


def most_played_unheard(titles: DataFrame, heard: DataFrame, listeners: DataFrame, k: int) -> DataFrame:
    """For each listener the ``k`` titles with most plays that they never played: ``user_id, rank, track_name, plays``.

    ``titles`` has ``track_name, plays``; ``heard`` the distinct pairs of ``user_id, track_name``; ``listeners`` the
    ``user_id`` of everyone to serve. Someone who played d distinct titles finds the answer among the first k + d, so
    each listener expands to exactly that many places: work grows with the distinct pairs, never with listeners
    times titles. The ranking is broadcast after a size check; above the limit it is joined by place.
    """
    n_titles = titles.count()
    ranked = number_rows(titles, [desc("plays"), asc("track_name")], "g")
    known = heard.groupBy("user_id").agg(_count().alias("d"))
    depth = F.least(F.coalesce("d", F.lit(0)) + k, F.lit(n_titles))
    wanted = listeners.join(known, "user_id", "left").where(depth > 0).select("user_id", F.explode(F.sequence(F.lit(1), depth)).alias("g"))
    board = F.broadcast(ranked) if n_titles <= UNHEARD_BROADCAST_ROWS else ranked
    open_titles = wanted.join(board, "g").join(heard, ["user_id", "track_name"], "left_anti")
    top = top_k_per_group(open_titles, ["user_id"], [F.col("g").asc()], k)
    return top.select("user_id", F.col("rank").cast("int"), "track_name", "plays")


def unheard_popular_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """For each listener, the ten globally most played titles they never played."""
    log = read_table(spark, folder, "listens")
    plays = log.where(F.col("track_name").isNotNull())
    titles = plays.groupBy("track_name").agg(_count().alias("plays"))
    heard = plays.where(F.col("user_id").isNotNull()).select("user_id", "track_name").distinct()
    # Every listener counts, also one whose plays all lack a title.
    listeners = log.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return most_played_unheard(titles, heard, listeners, 10)


# --- calendar ---------------------------------------------------------------------------------

DAILY_ACTIVE_LISTENERS_SQL = (
    "WITH "
    + TIMED
    + """
SELECT CAST(play_time AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM secs WHERE play_time IS NOT NULL GROUP BY 1"""
)


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    plays = load_plays(spark, folder).where(F.col("play_time").isNotNull())
    return plays.withColumn("sec", epoch_seconds("play_time"))


def daily_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners and plays per UTC day."""
    return (
        _timed(spark, folder)
        .groupBy(day_of("sec").alias("day"))
        .agg(F.countDistinct("user_id").alias("listeners"), _count().alias("plays"))
    )


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listeners per UTC day from HyperLogLog sketches.

    ``daily_listener_sketches`` keeps the per-day sketches; ``hll_union_agg`` over them gives
    weeks or months without touching the plays again.
    """
    sketches = daily_listener_sketches(spark, folder)
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("listeners"))


def daily_listener_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """One HyperLogLog sketch (lgConfigK 14, about 0.8% error) of user ids per UTC day."""
    timed = _timed(spark, folder).where(F.col("user_id").isNotNull())
    return timed.groupBy(day_of("sec").alias("day")).agg(F.hll_sketch_agg("user_id", 14).alias("sketch"))


def roll_up_listener_sketches(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Merge daily sketches into weeks or months and estimate distinct listeners per period."""
    start = F.trunc("day", period) if period == "month" else F.date_trunc("week", "day").cast("date")
    return sketches.groupBy(start.alias("period_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("listeners")
    )


HOURLY_PLAY_PROFILE_SQL = (
    "WITH "
    + TIMED
    + """
SELECT CAST(isodow(play_time) AS INTEGER) AS weekday, CAST(hour(play_time) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM secs WHERE play_time IS NOT NULL GROUP BY 1, 2"""
)


def hourly_play_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners by ISO weekday (1 = Monday) and UTC hour."""
    return (
        _timed(spark, folder)
        .groupBy(weekday_of("sec").alias("weekday"), hour_of_day("sec").alias("hour"))
        .agg(_count().alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


WEEKLY_TRACK_CHARTS_SQL = (
    "WITH "
    + TIMED
    + """, c AS (
  SELECT CAST(date_trunc('week', play_time) AS DATE) AS week_start, track_name, count(*) AS plays,
         count(DISTINCT user_id) AS listeners
  FROM secs WHERE play_time IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, track_name, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_name) AS rank FROM c
) WHERE rank <= 20"""
)


def weekly_track_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most played titles of each ISO week (Monday start), with distinct listeners."""
    timed = _timed(spark, folder).where(F.col("track_name").isNotNull())
    counts = timed.groupBy(week_start("sec").alias("week_start"), "track_name").agg(
        _count().alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    ranked = top_k_per_group(
        counts, ["week_start"], [desc("plays"), asc("track_name")], 20, split_by=["track_name"], splits=16
    )
    return ranked.select("week_start", F.col("rank").cast("int"), "track_name", "plays", "listeners")


FIRST_LISTENS_SQL = (
    "WITH "
    + TIMED
    + """
SELECT user_id, track_name, min(play_time) AS first_played, count(*) AS plays FROM secs
WHERE user_id IS NOT NULL AND track_name IS NOT NULL AND play_time IS NOT NULL GROUP BY 1, 2"""
)


def _first_listens(spark: SparkSession, folder: str) -> DataFrame:
    return _timed(spark, folder).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())


def first_listens(spark: SparkSession, folder: str) -> DataFrame:
    """When each listener first played each title, and how often they played it."""
    return (
        _first_listens(spark, folder)
        .groupBy("user_id", "track_name")
        .agg(F.min("play_time").alias("first_played"), _count().alias("plays"))
    )


NEW_TRACK_SHARE_MONTHLY_SQL = (
    "WITH "
    + TIMED
    + """, r AS (
  SELECT user_id, track_name, play_time FROM secs
  WHERE user_id IS NOT NULL AND track_name IS NOT NULL AND play_time IS NOT NULL
), f AS (SELECT user_id, track_name, min(play_time) AS first_played FROM r GROUP BY 1, 2),
m AS (
  SELECT r.user_id, CAST(date_trunc('month', r.play_time) AS DATE) AS month, count(*) AS plays,
         count(*) FILTER (WHERE r.play_time = f.first_played) AS new_plays
  FROM r JOIN f USING (user_id, track_name) GROUP BY 1, 2
), t AS (
  SELECT user_id, CAST(date_trunc('month', first_played) AS DATE) AS month, count(*) AS new_titles FROM f GROUP BY 1, 2
)
SELECT m.user_id, m.month, m.plays, m.new_plays, coalesce(t.new_titles, 0) AS new_titles,
       m.new_plays / m.plays AS new_share
FROM m LEFT JOIN t USING (user_id, month)"""
)


def new_track_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener and UTC month: plays, plays of titles at their first instant, new titles."""
    rows = _first_listens(spark, folder)
    first = rows.groupBy("user_id", "track_name").agg(F.min("play_time").alias("first_played"))
    marked = rows.join(first, ["user_id", "track_name"]).withColumn("month", month_start("sec"))
    monthly = marked.groupBy("user_id", "month").agg(
        _count().alias("plays"),
        F.count(F.when(F.col("play_time") == F.col("first_played"), 1)).alias("new_plays"),
    )
    titles = first.groupBy("user_id", month_start(epoch_seconds("first_played")).alias("month")).agg(
        _count().alias("new_titles")
    )
    return monthly.join(titles, ["user_id", "month"], "left").select(
        "user_id",
        "month",
        "plays",
        "new_plays",
        F.coalesce("new_titles", F.lit(0)).cast("long").alias("new_titles"),
        (F.col("new_plays") / F.col("plays")).alias("new_share"),
    )


LISTENER_RETENTION_COHORTS_SQL = (
    "WITH "
    + TIMED
    + """, r AS (
  SELECT user_id, CAST(date_trunc('month', play_time) AS DATE) AS month FROM secs
  WHERE user_id IS NOT NULL AND play_time IS NOT NULL
), c AS (SELECT user_id, min(month) AS cohort_month FROM r GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, r.month) AS INTEGER) AS months_after,
         count(DISTINCT r.user_id) AS active_users
  FROM r JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_after, s.cohort_size, a.active_users FROM a JOIN sizes s USING (cohort_month)"""
)


def listener_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts by first play, and how many of each cohort play in each later month."""
    timed = _timed(spark, folder).where(F.col("user_id").isNotNull())
    active = timed.select("user_id", month_start("sec").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    joined = active.join(cohort, "user_id").withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("int")
    )
    counts = joined.groupBy("cohort_month", "months_after").agg(_count().alias("active_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_after", "cohort_size", "active_users")


IMPLAUSIBLE_PLAY_BURSTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM listens), "
    + TIMED.replace("FROM listens", "FROM d")
    + """, m AS (
  SELECT user_id, date_trunc('minute', play_time) AS minute, count(*) AS n FROM secs
  WHERE user_id IS NOT NULL AND play_time IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, count(*) AS burst_minutes, max(n) AS max_per_minute, min(minute) AS first_burst
FROM m WHERE n > 5 GROUP BY 1"""
)


def implausible_play_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners with minutes holding more than 5 distinct plays (bots or replayed logs)."""
    distinct = read_table(spark, folder, "listens").select(*PLAYS_COLUMNS).distinct()
    timed = with_play_time(distinct).where(F.col("user_id").isNotNull() & F.col("play_time").isNotNull())
    per_minute = timed.groupBy("user_id", minute_start(epoch_seconds("play_time")).alias("minute")).agg(
        _count().alias("n")
    )
    return (
        per_minute.where(F.col("n") > 5)
        .groupBy("user_id")
        .agg(_count().alias("burst_minutes"), F.max("n").alias("max_per_minute"), F.min("minute").alias("first_burst"))
    )


# --- approximate -------------------------------------------------------------------------------


def approx_listeners_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listeners per title (HyperLogLog++, 1% relative standard error)."""
    plays = read_table(spark, folder, "listens").where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    return plays.groupBy("track_name").agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("listeners"))


def approx_heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with at least 0.1% of all plays, with their estimated play counts.

    One pass counts the rows and fills a frequent-items sketch of fixed size. Its estimates are never
    below the true count and at most about 0.01% of all plays above it. At most 1,000 titles can
    have such a share, so the 2,000 that are asked for hold all of them.
    """
    sketch = F.expr("approx_top_k(track_name, 2000, 20000)")
    found = read_table(spark, folder, "listens").agg(_count().alias("n"), sketch.alias("top")).select("n", F.explode("top").alias("t"))
    frequent = found.where(F.col("t.item").isNotNull() & (F.col("t.count") >= 0.001 * F.col("n")))
    return frequent.select(F.col("t.item").alias("track_name"), F.col("t.count").cast("double").alias("est_plays"))
