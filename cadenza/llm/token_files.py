"""Token ids as flat binary files: unsigned integers one after another, and 64-bit offsets.

A folder holds one shard per range of document ids. Shard ``x`` is three little-endian files:
``x.ids`` (all token ids, 16 or 32 bits each), ``x.offsets`` (64-bit place of each document in
the ids file, counted in tokens, and one more entry for the end) and ``x.docs`` (64-bit document
ids). The table ``manifest`` lists the shards with the number of documents and tokens before
each, so the place of a document in the whole corpus is its shard's base plus its offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tokenizing import TEXT_BYTES, encoder
from cadenza.llm.words import slices

#: Stands for a missing document id in the files.
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 1 << 20
SHARD = "shard int, name string, bits int, documents long, tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, tokens binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, bits: int = 16) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new ``folder`` by ascending id.

    Every document ends with ``end_id``. A null text counts as empty; null ids come first; rows
    that share an id follow each other in a fixed order. ``bits`` is 16 or 32; an id that does
    not fit raises ``ValueError``. A repeated task writes files of a new name and only a finished
    task's files enter the manifest, so lost executors leave no half-written shard behind.
    """
    ranged = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .select("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        ids, lengths = [], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in slices(batches, TEXT_BYTES):
                tokens, n = encoder(tokenizer).encode(batch.column("text"), end_id)
                if len(tokens) and int(tokens.max()) >> bits:
                    raise ValueError(f"a token id needs more than {bits} bits")
                out.write(tokens.astype(f"<u{bits // 8}").tobytes())
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
                lengths.append(n)
        offsets = np.concatenate([[0], *lengths]).cumsum()
        for kind, values in (("offsets", offsets.astype("<u8")), ("docs", np.concatenate([[], *ids]).astype("<i8") if not ids else np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        row = {"shard": [shard], "name": [name], "bits": [bits], "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("name", pa.string()), ("bits", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ranged.mapInArrow(write, SHARD).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard, with ``first_document`` and ``first_token``: what lies in the shards before it."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumns(
        {f"first_{x}": F.coalesce(F.sum(f"{x}s").over(before), F.lit(0)) for x in ("document", "token")}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``tokens`` (its ids as little-endian 32-bit integers).

    One task reads each shard, memory-mapped where the folder is a local or mounted path.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
        for shard in (row for batch in batches for row in batch.to_pylist()):
            at = f"{path}/{shard['name']}"
            if not shard["documents"]:
                continue
            with opened(f"{at}.offsets") as x, opened(f"{at}.docs") as y:
                offsets = np.frombuffer(x.read_buffer(), "<u8").astype(np.int64)
                docs = np.frombuffer(y.read_buffer(), "<i8")
            width = shard["bits"] // 8
            with opened(f"{at}.ids") as ids:
                a = 0
                while a < len(docs):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_TOKENS, "right")) - 1)
                    ids.seek(int(offsets[a]) * width)
                    tokens = np.frombuffer(ids.read_buffer(int(offsets[b] - offsets[a]) * width), f"<u{width}").astype("<u4")
                    cuts = ((offsets[a : b + 1] - offsets[a]) * 4).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[a:b], mask=docs[a:b] == NO_ID),
                            pa.array(offsets[a:b] + shard["first_token"]),
                            pa.array(np.diff(offsets[a : b + 1])),
                            pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(tokens)]),
                        ],
                        ["doc_id", "start", "n_tokens", "tokens"],
                    )
                    a = b

    shards = read_manifest(spark, folder)
    return shards.repartition(max(1, shards.count())).mapInArrow(read, DOCUMENT)
