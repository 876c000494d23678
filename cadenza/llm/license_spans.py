"""Finding licence statements and notices by voting on diagonals.

Every pair of neighbouring words in a document is hashed and joined with the same pairs of the
templates. A pair at word ``i`` of the document and word ``j`` of a template votes for the diagonal ``i - j``:
the place where the whole template would begin. A verbatim copy puts all its votes on one
diagonal; a word that was added or left out moves the rest to a neighbouring one. So neighbouring diagonals
are merged, and a span counts if it holds enough of its template.

All work is done by built-in functions. The templates are a short list in the code, so their side of the
join is broadcast; documents are read once, and only votes travel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Everything in ASCII but digits and letters separates words; all other characters belong to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FINDINGS = "array<struct<start:bigint,end:bigint,label:string,template:string,score:double>>"


@dataclass(frozen=True)
class Template:
    """A text to look for. ``least`` is the share of its word pairs that a span must hold; 1 means verbatim."""

    name: str
    label: str
    text: str
    least: float = 1.0


#: Names of licences, as short statements have them.
PHRASES = (
    Template("mit phrase", "mit", "mit license"),
    Template("apache phrase", "apache", "apache license"),
    Template("gpl phrase", "gpl", "general public license"),
)
#: Further names, and the sentences by which published licence notices are known.
NOTICES = (
    Template("bsd phrase", "bsd", "bsd license"),
    Template("mozilla phrase", "mpl", "mozilla public license"),
    Template("cc by phrase", "cc-by", "cc by 4 0"),
    Template("cc by-nc phrase", "cc-by-nc", "cc by nc 4 0"),
    Template("cc by-sa phrase", "cc-by-sa", "cc by sa 4 0"),
    Template("creative commons phrase", "cc", "creative commons attribution"),
    Template(
        "mit notice",
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software",
        0.7,
    ),
    Template(
        "apache notice",
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        0.7,
    ),
    Template(
        "gpl notice",
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation",
        0.7,
    ),
    Template(
        "bsd notice",
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        0.7,
    ),
    Template(
        "isc notice",
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
        0.7,
    ),
)
TEMPLATES = PHRASES + NOTICES


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for a null one."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_pairs(words: str) -> Column:
    """Each word with the one after it; the last word stands with a null."""
    return F.arrays_zip(F.col(words).alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("b"))


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per word pair of each template, with its hash and place."""
    listed = F.array(*(F.struct(F.lit(x.name).alias("template"), F.lit(x.label).alias("label"), F.lit(x.text).alias("text"), F.lit(float(x.least)).alias("least")) for x in templates))
    words = spark.range(1).select(F.explode(listed).alias("x")).select("x.*", words_of(F.col("x.text")).alias("w"))
    pairs = words.select("template", "label", "least", (F.size("w") - 1).alias("pairs"), F.posexplode(word_pairs("w")).alias("j", "pair"))
    hashed = F.xxhash64("pair.a", "pair.b").alias("hash")
    return pairs.where("pair.b is not null").select(hashed, F.col("pair").alias("same"), "j", "template", "label", "least", "pairs")


def votes(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """The word pairs that documents share with templates, and the first word pair of every document.

    The first one carries ``row``, the document's other columns, so that documents without any vote remain
    and no text has to be read or moved a second time.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), F.lit(0).alias("_"))
    read = docs.select(others.alias("row"), F.monotonically_increasing_id().alias("doc"), words_of(F.col("text")).alias("w"))
    read = read.withColumn("n_words", F.size("w")).select("row", "doc", "n_words", F.posexplode_outer(word_pairs("w")).alias("i", "pair"))
    read = read.withColumn("hash", F.xxhash64("pair.a", "pair.b"))
    known = F.broadcast(template_pairs(docs.sparkSession, templates).withColumnRenamed("hash", "known"))
    met = read.join(known, (F.col("hash") == F.col("known")) & (F.col("pair") == F.col("same")), "left")
    first = F.coalesce("i", F.lit(0)) == 0
    carried = F.when(first, F.struct("row", F.col("n_words").cast("long").alias("n_words"))).alias("carried")
    return met.where(first | F.col("template").isNotNull()).select("doc", carried, "template", "label", "least", "pairs", "i", "j")


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every column of ``docs`` but ``text``, with ``n_words`` and ``findings``.

    ``docs`` has ``text`` and any other columns; those named ``n_words`` or ``findings`` are replaced. A finding has
    the first word (from 0) and the one after the last, the label and name of its template, and the share
    of the template that it holds. Findings are ordered by place; spans of different templates may
    overlap. Rows are treated one by one, so repeated rows give repeated results. A null or empty text
    has no words and no findings, and an empty table gives an empty result.
    """
    met = votes(docs, templates).repartition("doc")
    slack = F.floor((1 - F.col("least")) * F.col("pairs"))
    kept = ["doc", "template", "label", "least", "pairs"]
    diagonals = met.groupBy(*kept, (F.col("i") - F.col("j")).alias("diagonal")).agg(
        F.collect_list("j").alias("held"), F.min("i").alias("start"), F.max("i").alias("last"), F.first("carried", ignorenulls=True).alias("carried")
    )
    # A lone pair of common words is no sign of a longer text.
    counts = F.col("template").isNull() | (F.size("held") >= F.least(F.lit(2), F.col("pairs")))
    in_order = Window.partitionBy("doc", "template").orderBy("diagonal")
    usable = diagonals.withColumn("held", F.when(counts, F.col("held")))
    before = F.last(F.when(F.col("held").isNotNull(), F.col("diagonal")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("diagonal") - before <= slack, 0).otherwise(1)
    runs = usable.withColumn("apart", F.when(F.col("held").isNotNull(), apart).otherwise(0)).withColumn("run", F.sum("apart").over(in_order))
    part = F.col("held").isNotNull()
    spans = runs.groupBy(*kept, "run").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"),
        F.min(F.when(part, F.col("start"))).cast("long").alias("start"),
        (F.max(F.when(part, F.col("last"))) + 2).cast("long").alias("end"),
        F.first("carried", ignorenulls=True).alias("carried"),
    )
    score = F.col("held") / F.col("pairs")
    # The words must also lie about as close together as they do in the template.
    right = F.col("template").isNotNull() & (score >= F.col("least")) & (F.col("end") - F.col("start") <= 2 * (F.col("pairs") + 1))
    finding = F.when(right, F.struct("start", "end", "label", "template", score.alias("score")))
    by_doc = spans.groupBy("doc").agg(F.array_sort(F.collect_list(finding)).cast(FINDINGS).alias("findings"), F.first("carried", ignorenulls=True).alias("carried"))
    others = [F.col(f"carried.row.`{c}`") for c in docs.columns if c not in ("text", "n_words", "findings")]
    return by_doc.select(*others, "carried.n_words", "findings")
