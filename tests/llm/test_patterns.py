"""Secrets and personal data against the plain patterns, on random texts made up of pieces of both."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cadenza.llm import disclosure, ordinal_quality, raking, secret_ledger

# Made-up pieces of credentials, addresses and numbers; none of them leads anywhere.
PIECES = [
    "password", "API_KEY", "token", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "deadbeef", "\n", "é", "word",
    "joe", "@", "mail.example.org", ".", "-", "10.0.0.1", "300.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "+44 (20) 7946 0958", "1", "23", "(4)", "x_y",
]


def _texts(n: int) -> list[str]:
    rng = random.Random(6)
    fixed = ["+1 (2) (3) (4) (5) (6) (7) (8) (9) 0", "", "é" * 50_000 + " a@b.cd " + "1 " * 9, "0123456789abcdef"]
    return fixed + ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(n)]


def _luhn(number: str) -> bool:
    digits = [int(x) for x in number if x.isdigit()][::-1]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + [x * 2 - 9 * (x > 4) for x in digits[1::2]]) % 10 == 0


def _found(text, patterns):
    spans = [(m.start(), i, kind, m.end()) for i, (kind, pattern, good) in enumerate(patterns) for m in re.finditer(pattern, text) if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_secrets_are_what_the_patterns_find(llm, scratch_dir):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [("assign", assign, lambda m: len(m[2]) >= 8), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    texts = _texts(1500)
    docs = llm.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("findings", F.lit("mine"))
    got = secret_ledger.find_secrets(docs, f"{scratch_dir}/ledger")
    assert got.columns == ["doc_id", "text", "findings"]
    for row in got.collect():
        assert [tuple(x) for x in row.findings] == _found(row.text, patterns), row.text


def test_a_new_version_of_a_rule_finds_what_the_old_one_missed(llm, scratch_dir):
    docs = llm.createDataFrame([(1, "0123456789abcdef")], "doc_id long, text string")
    assert secret_ledger.find_secrets(docs, f"{scratch_dir}/ledger").first().findings == []
    shorter = (secret_ledger.Rule("hex", 2, "[0-9a-f]+", 0, 16),)
    assert [tuple(x) for x in secret_ledger.find_secrets(docs, f"{scratch_dir}/ledger", shorter).first().findings] == [("hex", 0, 16)]


def test_personal_data_is_what_the_patterns_find(llm):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: _luhn(m[0])),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(x.isdigit() for x in m[0]) <= 15),
    ]
    docs = llm.createDataFrame([*enumerate(_texts(1500)), (-1, None)], "doc_id long, text string").withColumn("findings", F.lit("mine"))
    for row in disclosure.find_disclosures(docs).collect():
        base = [tuple(x) for x in row.findings if x.kind in disclosure.KINDS]
        assert base == _found(row.text or "", patterns), row.text


def test_words_near_an_address_are_whole():
    text = "far " * 20 + "x" * 500 + " near a@b.cd-tail " + "y" * 500 + " end"
    start = text.index("a@b.cd")
    assert disclosure._near(text, start, start + 6) == ["far"] * 6 + ["x" * 500, "near", "y" * 500, "end"]


def test_columns_named_like_results_do_no_harm(llm, odd_docs):
    clashing = odd_docs.withColumns({c: F.lit("mine") for c in ("kept", "p_grade", "selected", "topic", "probability", "n_tokens", "row")})
    model = ordinal_quality.fit_model(clashing, llm.createDataFrame([(20, 1), (40, 0)], "doc_id long, grade int"), grades=2)
    graded = ordinal_quality.grade_documents(clashing, model, least=1)
    mixed = raking.mix(clashing)
    assert len(set(graded.columns)) == len(graded.columns) and len(set(mixed.columns)) == len(mixed.columns)
    assert graded.where("kept OR NOT kept").count() == mixed.where("selected OR NOT selected").count() == odd_docs.count()
