"""The corpus operators as analyses over a folder of tables: ``(spark, folder) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    disclosure,
    license_spans,
    line_runs,
    near_duplicates,
    ordinal_quality,
    packing,
    pivot_search,
    raking,
    secret_ledger,
    token_files,
    vector_duplicates,
)
from cadenza.llm.shipping import ship_package
from cadenza.workspace import run_folder

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files, read them back and return a checksum of each.

    ``start`` counts the tokens of all documents before it, by ascending ``doc_id``.
    """
    out = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def _digest(found: DataFrame, kinds: list[str], *others: Column) -> DataFrame:
    """Per document the number of findings of each kind, a checksum of these and all findings as text."""
    text = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    joined = lambda findings: F.array_join(F.transform(findings, text), ",")
    some = lambda names: F.filter("findings", lambda x: x["kind"].isin(names))
    base = some(kinds)
    counts = [F.size(some([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"), *others)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in all documents, scanned with a new ledger."""
    found = secret_ledger.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"), run_folder(spark, "secret_ledger"))
    return _digest(found, [x.name for x in secret_ledger.RULES])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in all documents, words that disclose them, and the texts without."""
    found = disclosure.find_disclosures(_table(spark, folder, "documents").select("doc_id", "text"))
    return _digest(found, list(disclosure.KINDS), disclosure.sanitised("text", "findings").alias("sanitised"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest integer inner product."""
    return pivot_search.top_products(pivot_search.quantised(_table(spark, folder, "embeddings")), k=20, every=20)


def graded(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Grade 0: toxic, 1: of low quality, 2: good. Learned from the table of labels."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = ordinal_quality.fit_model(docs, _table(spark, folder, "labels").select("doc_id", grade.alias("grade")), grades=3)
    return ordinal_quality.grade_documents(docs, model, least=2)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether to keep it."""
    return graded(spark, folder, _table(spark, folder, "documents")).select("doc_id", "expected_grade", "p_grade", "kept")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on so that sources, languages and topics get softened shares."""
    mixed = raking.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of 50 words or more that an earlier document already has."""
    return line_runs.remove_repeated_lines(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of 0.98 or more."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"), least=0.98)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 per cent or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), END_ID, capacity=1024)
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements and notices in all documents: labels, first and last place, and how complete the best one is.

    ``base`` columns cover the names of the MIT, Apache and General Public licences alone.
    """
    names = [x.name for x in license_spans.PHRASES]
    found = license_spans.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("findings", lambda x: x["template"].isin(names))
    starts = F.transform("base", lambda x: x["start"])
    joined = lambda findings: F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("findings").alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
