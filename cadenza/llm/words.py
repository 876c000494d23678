"""Vectorised word and shingle hashing over Arrow columns of text.

A word is a run of characters other than ASCII white space; letters A-Z count as lower case.
Each distinct word of a batch is hashed once, so the cost per repeated word is one lookup.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of the column ``text`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
    _release()


def _release() -> None:
    """Give freed memory back to the machine, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # other C libraries have no such call
        ctypes.CDLL(None).malloc_trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in order, and the number of words of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, parent = lists.flatten(), pc.list_parent_indices(lists)
    there = pc.greater(pc.binary_length(flat), 0)
    flat, parent = flat.filter(there), parent.filter(there)
    return flat, np.bincount(parent.to_numpy(), minlength=len(texts))


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string; equal strings are hashed once."""
    coded = values.dictionary_encode()
    own = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy()] if len(values) else own


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    flat, counts = split_words(texts)
    return hash_strings(flat), counts


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` consecutive words per text, ascending within each text.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none. Returns the hashes text by text and their number for each text.
    """
    words, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts, n)
    left = np.repeat(np.minimum(counts, width), n)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    value = np.repeat(np.minimum(counts, width).astype(np.uint64), n)
    for i in range(width):
        value = np.where(i < left, mix(value * np.uint64(3) + padded[at + i]), value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(counts))
