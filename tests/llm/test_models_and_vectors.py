"""Vector searches against brute force, the quality model on held-out texts, and mixing by its targets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.llm import ordinal_quality, pivot_search, raking, vector_duplicates


@pytest.fixture(scope="module")
def vectors(llm):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = []
    for i in range(600):
        x = base[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.1, 1.0])
        rows.append((i, x.astype(np.float32).tolist(), i % 3 if i % 50 else None))
    rows += [(600 + i, rows[7][1], 1) for i in range(40)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, [], 1), (720, [float("inf")] * 16, 1)]
    return rows, llm.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)


def _sound(x):
    return bool(x) and all(y is not None and np.isfinite(y) for y in x)


def test_top_products_equal_brute_force(vectors):
    rows, table = vectors
    whole = {i: np.floor(64 * np.array(x, np.float64)) for i, x, _ in rows if _sound(x)}
    expected = []
    for query in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ x), i) for i, x in whole.items() if i != query)[:20]
        expected += [(query, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    sound = table.where("vec_id != 704")
    got = pivot_search.top_products(pivot_search.quantised(sound)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == expected


def test_vector_duplicates_find_the_links_of_brute_force(vectors):
    rows, table = vectors
    good = [(i, np.array(x, np.float64), label) for i, x, label in rows if _sound(x) and any(x) and label is not None]
    x = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    labels = np.array([label for *_, label in good])
    links = ((x @ x.T >= 0.98) & (labels[:, None] == labels)).sum(1) - 1
    expected = {i: int(n) for (i, *_), n in zip(good, links, strict=True)}
    got = {r.vec_id: r for r in vector_duplicates.vector_duplicates(table).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= expected.get(i, 0) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(expected.values())
    assert got[639].component_id == got[7].component_id


def test_vector_operators_take_empty_tables(llm):
    none = llm.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates.vector_duplicates(none).count() == 0
    assert pivot_search.top_products(pivot_search.quantised(none)).count() == 0


def test_quality_model_orders_held_out_texts(llm):
    rng = random.Random(2)
    marks = {0: ["vile", "foul"], 1: ["spam", "###"], 2: ["clear", "fine"]}
    rows = []
    for i in range(900):
        grade = rng.choice([0, 1, 2, 2])
        words = [f"w{rng.randrange(300)}" for _ in range(30)] + rng.choices(marks[grade], k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    rows += [(None, "clear", None), (1000, None, None), (1001, "", None)]
    table = llm.createDataFrame(rows, "doc_id long, text string, grade int")
    docs = table.drop("grade")
    model = ordinal_quality.fit_model(docs, table.where("doc_id < 600").select("doc_id", "grade"), grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = ordinal_quality.grade_documents(docs, model, least=2)
    assert graded.count() == len(rows)
    held_out = graded.join(table.select("doc_id", "grade"), "doc_id").where("doc_id between 600 and 899")
    right = held_out.where(F.col("kept") == (F.col("grade") == 2)).count()
    assert right >= 0.95 * held_out.count()
    means = [r[1] for r in held_out.groupBy("grade").agg(F.avg("expected_grade")).orderBy("grade").collect()]
    assert means == sorted(means)


def test_a_model_without_ratings_says_nothing(llm, odd_docs, no_docs):
    model = ordinal_quality.fit_model(odd_docs, no_docs.select("doc_id", F.lit(1).alias("grade")), grades=3)
    assert {r.p_grade for r in ordinal_quality.grade_documents(odd_docs, model, least=1).collect()} == {0.5}


def test_raking_meets_every_margin():
    tokens = np.array([500.0, 100, 80, 300])
    cells = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    chance = raking.rake(tokens, cells, [np.array([200.0, 200]), np.array([150.0, 250])])
    assert np.allclose(np.bincount(cells[0], tokens * chance), [200, 200])
    assert np.allclose(np.bincount(cells[1], tokens * chance), [150, 250])
    assert chance.max() <= 1


def test_mixing_lifts_rare_sources(llm):
    rows = [(i, f"word{i} and more text", "big" if i % 10 else "small", "en") for i in range(3000)]
    docs = llm.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    shares = {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 1.0}}
    got = raking.mix(docs, shares, size=0.4)
    chosen = {r.source: r.n for r in got.where("selected").groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(chosen["small"] / sum(chosen.values()) - 0.2) < 0.04
    assert abs(sum(chosen.values()) / 12000 - 0.4) < 0.04


def test_mixing_treats_each_of_many_sources_alike(llm, monkeypatch):
    docs = llm.range(600).selectExpr("id AS doc_id", "'same few words' AS text", "concat('s', 1000 + id % 300) AS source", "'en' AS lang")
    chances = {r.probability for r in raking.mix(docs, size=0.7).collect()}
    assert max(chances) - min(chances) < 1e-6
    assert min(chances) == pytest.approx(0.7)
    shares = {"source": {"s1005": 0.5, "s1299": 0.5}}
    for at_once in (raking.CELLS_AT_ONCE, 10):
        monkeypatch.setattr(raking, "CELLS_AT_ONCE", at_once)
        got = {r.source: r.probability for r in raking.mix(docs, shares, size=0.002).collect()}
        assert {k: pytest.approx(x) for k, x in got.items() if x} == {"s1005": 0.3, "s1299": 0.3}


def test_raking_a_table_equals_raking_in_one_process(llm):
    rows = [(f"s{i % 7}", f"l{i % 3}", f"topic{i % 2}", 10 + i * i % 97) for i in range(42)]
    cells = llm.createDataFrame(rows, "source string, lang string, topic string, n long")
    expected = {row[:3]: pytest.approx(row[3], rel=1e-6) for row in raking._cell_chances(cells.collect(), {}, 0.5)}
    assert {tuple(row[:3]): row[3] for row in raking.rake_table(cells, {}, 0.5).collect()} == expected


def test_topics_are_the_means_of_all_their_documents(llm):
    texts = [" ".join(f"w{i % 8}x{(i * k) % 11}" for k in range(1, 9)) for i in range(6000)]
    x = raking.word_sketches(pa.array(texts))
    rows = llm.createDataFrame([(i * 7919, row.tobytes()) for i, row in enumerate(x)], "mark long, sketch binary")
    centres = raking.topic_centres(rows)
    assert len(centres) == 8
    own = (x.astype(float) @ centres.T).argmax(1)
    for i, centre in enumerate(centres):
        mean = x[own == i].sum(0, dtype=float)
        assert mean @ centre / np.linalg.norm(mean) / np.linalg.norm(centre) == pytest.approx(1, abs=1e-9)


def test_mixing_odd_and_empty_tables(odd_docs, no_docs):
    got = raking.mix(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("n_tokens = 0 and not selected").count() == 0
    assert raking.mix(no_docs).count() == 0
