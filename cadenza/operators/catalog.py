"""Joins against the track catalog.

The catalog is a fixed list of tracks, so it is normally broadcast; its row count is checked
first and, above the limit, a shuffle join is used instead. Plays without a track id never
take part in the shuffle (NULL keys would all hash to one task); they are added back with
empty catalog columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import name_key

BROADCAST_ROWS = 2_000_000


def attach_catalog(
    plays: DataFrame, catalog: DataFrame, key: str | list[str] = "track_id", broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Left-join catalog columns onto every play by ``key``; the catalog key must be unique."""
    keys = [key] if isinstance(key, str) else key
    small = catalog.count() <= broadcast_rows
    if small:
        return plays.join(F.broadcast(catalog), keys, "left")
    there = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
    keyed = plays.where(there).join(catalog, keys, "left")
    unkeyed = plays.where(~there)
    for field in catalog.schema.fields:
        if field.name not in keys:
            unkeyed = unkeyed.withColumn(field.name, F.lit(None).cast(field.dataType))
    return keyed.unionByName(unkeyed)


def match_catalog(plays: DataFrame, catalog: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add ``catalog_track_id`` and ``matched_by`` to every play.

    A known ``track_id`` decides alone (``id``). Other plays are looked up by artist and title, ignoring case, outer
    white space and the Unicode form: one such track is a match (``name``), several are ``ambiguous``, and without
    any, or with a name missing, it is ``none``. Each lookup is one join; only plays that the first left open
    have keys for the second.
    """
    by_id = catalog.select("track_id", F.lit(True).alias("_known"))
    by_name = catalog.groupBy(name_key("artist_name").alias("_artist"), name_key("track_name").alias("_title")).agg(
        F.count(F.lit(1)).alias("_tracks"), F.min("track_id").alias("_found")
    )
    first = attach_catalog(plays, by_id, "track_id", broadcast_rows)
    open_names = F.col("_known").isNull() & F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    keyed = first.withColumns({k: name_key(F.when(open_names, F.col(c))) for k, c in (("_artist", "artist_name"), ("_title", "track_name"))})
    found = attach_catalog(keyed, by_name, ["_artist", "_title"], broadcast_rows)
    known, tracks = F.col("_known").isNotNull(), F.col("_tracks")
    return found.select(
        *plays.columns,
        F.when(known, F.col("track_id")).when(tracks == 1, F.col("_found")).alias("catalog_track_id"),
        F.when(known, "id").when(tracks == 1, "name").when(tracks > 1, "ambiguous").otherwise("none").alias("matched_by"),
    )
