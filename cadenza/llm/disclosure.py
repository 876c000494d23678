"""Sanitising personal data, and words that give it away.

Addresses and numbers of people follow fixed patterns. Other words can disclose them as well: a
name that only ever stands beside one mail address tells who is meant. The corpus shows how
strongly. With p(e) the share of documents that hold the entity e, and p(e|w) that share among
documents with the word w near e, a word discloses ``1 + log p(e|w) / -log p(e)`` of the entity's
information: 1 if the word never comes without it, 0 if it says nothing. Words above a threshold
are removed, less telling ones are generalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.rows import packed, unpacked
from cadenza.llm.words import slices, word_hashes
from cadenza.workspace import checkpoint_root

#: In the order in which findings at the same place are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins at the first digit of a run, so no run is searched again from its middle.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Words so near an entity count as standing beside it.
WINDOW = 8
#: An entity and a word must meet in so many different surroundings before they count as linked.
SUPPORT = 3
REMOVE, GENERALISE = 0.95, 0.85
#: Words looked for in one pass over the texts, 8 MB of hashes; more words take more passes.
WORDS_A_PASS = 1_000_000
FINDINGS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
FINDINGS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each mail or network address, card and phone number."""
    out = [("email", *x) for x in _emails(text)]
    for m in IP.finditer(text):
        if all(len(x) < 4 and int(x or 0) < 256 for x in (part.lstrip("0") for part in m[0].split("."))):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(x.isdigit() for x in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def _hash(word: str) -> int:
    """The value that ``word_hashes`` gives the word, as a signed number."""
    value = xxhash.xxh3_64_intdigest(word.encode().lower())
    return value - (value >> 63 << 64)


def _suspects(texts: pa.Array) -> np.ndarray:
    """Texts that can hold personal data at all."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, r"@|\+[0-9]|[0-9]\D?[0-9]"), False).to_numpy(zero_copy_only=False))


def surroundings(docs: DataFrame) -> DataFrame:
    """Each entity of a document with each word near it, once: ``entity``, ``word`` and ``around``.

    ``around`` is a hash of all words near the entity. Word 0 stands for the entity itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, rows = batch.column("text"), []
            for i in _suspects(texts).tolist():
                text = texts[i].as_py()
                found = personal_data(text)
                met: dict[tuple[int, int], int] = {}
                for kind, start, end in found:
                    entity = _hash(f"{kind}:{text[start:end]}")
                    near = [_hash(x) for x in _near(text, start, end)]
                    around = _hash(repr(near))
                    met.update({(entity, 0): around, **{(entity, x): around for x in near}})
                rows += [(*key, around) for key, around in met.items()]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["entity", "word", "around"])

    return docs.select("text").mapInArrow(run, "entity long, word long, around long")


def _near(text: str, start: int, end: int) -> list[str]:
    """The whole words beside a place; those that hold digits or @ are data themselves, and so is what adheres to it."""
    begin, reach, before = start, 24 * WINDOW, []
    while begin and len(before) <= WINDOW + 1:  # the first one found may be cut off
        begin, reach = max(0, start - reach), 4 * reach
        before = [m for m in WORD.finditer(text, begin, start) if m.end() < start]
    after = (m for m in WORD.finditer(text, end) if m.start() > end)
    return [m[0] for m in [*before[-WINDOW:], *islice(after, WINDOW)] if not re.search("[0-9@]", m[0])]


def _passes(words: DataFrame) -> Iterator[np.ndarray]:
    """The column ``word`` in sorted parts that are small enough to send to every task."""
    parts = -(-words.count() // WORDS_A_PASS)
    for part in range(parts):
        rows = words.where(F.pmod("word", F.lit(parts)) == part).select("word").toArrow()
        yield np.sort(rows.column("word").to_numpy())


def documents_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """In how many of all documents each of ``words`` occurs: ``word``, ``n``."""

    def counting(wanted: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found, n = word_hashes(batch.column("text"))
                found = found.view(np.int64)
                here = np.isin(found, wanted)
                pairs = np.unique(np.stack([np.repeat(np.arange(len(n)), n)[here], found[here]]), axis=1)
                word, times = np.unique(pairs[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(times)], ["word", "n"])

        return run

    out = docs.sparkSession.createDataFrame([], "word long, n long")
    for wanted in _passes(words):
        out = out.union(docs.select("text").mapInArrow(counting(wanted), "word long, n long"))
    return out.groupBy("word").agg(F.sum("n").alias("n"))


def telling_words(docs: DataFrame) -> DataFrame:
    """Words that disclose an entity: ``word`` (hash) and ``told``, the share of its information."""
    met = surroundings(docs).groupBy("entity", "word").agg(F.count("*").alias("both"), F.countDistinct("around").alias("support")).checkpoint()
    pairs = met.where((F.col("word") != 0) & (F.col("support") >= SUPPORT))
    total = docs.count()
    # What all documents hold carries no information that a word could disclose.
    holds = met.where((F.col("word") == 0) & (F.col("both") < total)).select("entity", F.col("both").alias("held"))
    known = pairs.join(documents_with(docs, pairs.select("word").distinct()), "word").join(holds, "entity")
    told = 1 + F.log(F.col("both") / F.col("n")) / F.log(F.lit(float(total)) / F.col("held"))
    return known.groupBy("word").agg(F.max(told).alias("told")).where(F.col("told") >= GENERALISE)


def find_disclosures(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``findings``: kind, start and end of what discloses a person.

    A column ``findings`` of the table itself is replaced. An empty table gives an empty result.

    Kinds are those of personal data and, for telling words, ``removed`` and ``general``. Findings are in order
    of start and do not depend on how rows are partitioned. ``docs`` has ``text``; null counts as empty.
    """
    checkpoint_root(docs.sparkSession)
    told = telling_words(docs.select("text")).checkpoint()
    out = docs.select(packed(docs), _base(F.coalesce("text", F.lit(""))).alias("findings"))
    for kind, level in (("removed", F.col("told") >= REMOVE), ("general", F.col("told") < REMOVE)):
        for words in _passes(told.where(level)):
            out = out.select("row", _marking(kind, words)(F.coalesce("row.text", F.lit("")), "findings").alias("findings"))
    return out.select(*unpacked(docs, "findings"), "findings")


@F.arrow_udf(FINDINGS)
def _base(texts: pa.Array) -> pa.Array:
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for i in _suspects(texts).tolist():
        out[i] = [{"kind": k, "start": a, "end": b} for k, a, b in personal_data(texts[i].as_py())]
    return pa.array(out, FINDINGS_ARROW)


def _marking(kind: str, words: np.ndarray):
    """A function that adds the places of ``words`` to the findings of a text."""

    @F.arrow_udf(FINDINGS)
    def mark(texts: pa.Array, findings: pa.Array) -> pa.Array:
        out, row = findings.to_pylist(), 0
        for batch in slices(iter([pa.record_batch({"text": texts})])):
            found, n = word_hashes(batch.column("text"))
            owner = np.repeat(np.arange(len(n)), n)[np.isin(found.view(np.int64), words)]
            for i in np.unique(owner).tolist():
                own = out[row + i]
                taken = [(x["start"], x["end"]) for x in own]
                for m in WORD.finditer(batch.column("text")[i].as_py()):
                    at = np.searchsorted(words, value := _hash(m[0]))
                    if at < len(words) and words[at] == value and not any(a < m.end() and m.start() < b for a, b in taken):
                        own.append({"kind": kind, "start": m.start(), "end": m.end()})
                own.sort(key=lambda x: x["start"])
            row += batch.num_rows
        return pa.array(out, FINDINGS_ARROW)

    return mark


@F.arrow_udf(T.StringType())
def sanitised(texts: pa.Array, findings: pa.Array) -> pa.Array:
    """The text with its findings replaced: data by its kind, telling words by what sort of word they are, or removed."""
    out = []
    for text, found in zip(texts.to_pylist(), findings.to_pylist(), strict=True):
        parts, end = [], 0
        for x in found or []:
            if text and x["start"] >= end:
                word = text[x["start"] : x["end"]]
                general = "[name]" if word[:1].isupper() else "[word]"
                parts += [text[end : x["start"]], {"removed": "", "general": general}.get(x["kind"], f"[{x['kind']}]")]
                end = x["end"]
        out.append(text if text is None else "".join(parts) + text[end:])
    return pa.array(out, pa.string())
