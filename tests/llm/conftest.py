"""Small documents and vectors for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cadenza.llm.shipping import ship_package

DOCUMENT = "doc_id long, text string, lang string, source string, task string, doc long"


@pytest.fixture(scope="session")
def llm(spark):
    ship_package(spark)
    return spark


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty, blank and long texts, repeated rows, equal texts, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = say(200), say(60)
    rows = [(None, say(30)), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, "a  b   c \n\n  d "), (7, say(9000)), (8, base), (9, base), (8, base)]
    for i in range(12):
        edited = base.split()
        for _ in range(rng.randint(0, 9)):
            edited[rng.randrange(200)] = say(1)
        rows.append((20 + i, " ".join(edited)))
    rows += [(40 + i, f"{say(40)}\n{passage}\n{say(rng.randint(3, 80))}") for i in range(6)]
    rows += [(60 + i, "\n".join(say(rng.randint(1, 9)) for _ in range(rng.randint(1, 30)))) for i in range(10)]
    rows.append((80, rows[-1][1]))
    rows.append((81, "same line\n" * 90))
    return rows


@pytest.fixture(scope="session")
def odd_docs(llm, odd_texts):
    """The texts with columns of names that the operators use themselves."""
    rows = [(i, t, None if n % 7 == 0 else "en", f"s{n % 3}", "mine", n) for n, (i, t) in enumerate(odd_texts)]
    return llm.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_docs(llm):
    return llm.createDataFrame([], DOCUMENT)
