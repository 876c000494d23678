"""The pipeline from raw documents to packed sequences on a small corpus. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_repeats(llm, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, copied = say(70), say(90)
    texts = [say(rng.randint(20, 90)) for _ in range(40)] + [f"{say(30)}\n{passage}\n{say(30)}" for _ in range(3)] + [f"{copied} {say(1)}" for _ in range(4)] + [None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "mine", "mine") for i, t in enumerate(texts)]
    docs = llm.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, selected string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    llm.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(llm, docs, str(tmp_path))
        assert out.columns == docs.columns and {r.kept for r in out.select("kept", "selected").collect()} <= {"mine"}, name
    lines = {r.doc_id: r.text for r in corpus_pipeline.new_lines(llm, docs, str(tmp_path)).collect()}
    assert [passage in lines[i] for i in (40, 41, 42)] == [True, False, False]
    left = {r.doc_id for r in corpus_pipeline.one_of_each(llm, docs, str(tmp_path)).collect()}
    assert left == set(range(len(texts))) - {44, 45, 46}
    places = corpus_pipeline.run(llm, str(tmp_path)).collect()
    assert places and {r.doc_id for r in places} <= left
