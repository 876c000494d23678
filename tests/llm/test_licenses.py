"""Licence spans against a plain search for phrases, and notices with words added or missing. All texts are made up."""

from __future__ import annotations

import re

from cadenza.llm import queries
from cadenza.llm.license_spans import PHRASES, TEMPLATES, find_licenses

ODD = [None, "", " \n ", "license", "mit", "MIT License", "the mit\nlicense. MIT-license; mit license", "Apache  License v2, or the GNU General Public License", "général mit license é", "general public\x00license public license"]


def _words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _phrases(text):
    words, found = _words(text), []
    for template in PHRASES:
        phrase = template.text.split()
        found += [(i, i + len(phrase), template.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return sorted(found)


def test_phrases_are_found_wherever_they_stand(llm, odd_texts):
    texts = ODD + [t for _, t in odd_texts] + ["mit license " * 3000 + "general public license"]
    rows = [(n % 7 or None, t, "mine", n) for n, t in enumerate(texts)]
    docs = llm.createDataFrame(rows + rows[:8], "doc_id long, text string, findings string, template int").repartition(3)
    got = find_licenses(docs)
    assert got.columns == ["doc_id", "template", "n_words", "findings"]
    seen = sorted((r.template, r.n_words, tuple((f.start, f.end, f.label) for f in r.findings if f.template in {x.name for x in PHRASES})) for r in got.collect())
    want = [(n, len(_words(t)), tuple(_phrases(t))) for n, t in enumerate(texts)]
    assert seen == sorted(want + want[:8])


def test_notices_survive_edits_but_need_most_of_their_words(llm):
    notice = next(x for x in TEMPLATES if x.name == "mit notice").text.split()
    edited = notice[:10] + ["really"] + notice[10:25] + notice[27:]
    texts = {"whole": notice, "edited": edited, "half": notice[: len(notice) // 2], "shuffled": sorted(notice), "plain": ["of", "the", "software", "to", "use"] * 40}
    rows = [(name, " ".join(["before"] * 5 + words + ["after"] * 5)) for name, words in texts.items()]
    got = {r.name: r.findings for r in find_licenses(llm.createDataFrame(rows, "name string, text string")).collect()}
    assert [(f.label, f.start, f.end, f.score) for f in got["whole"]] == [("mit", 5, 5 + len(notice), 1.0)]
    (found,) = got["edited"]
    assert (found.label, found.start, found.end) == ("mit", 5, 5 + len(edited)) and 0.7 <= found.score < 1
    assert not got["half"] and not got["shuffled"] and not got["plain"]


def test_documents_report_base_names_apart(llm, tmp_path):
    rows = [(1, "Mit License and bsd license"), (2, None), (3, "licensed under CC BY-NC 4.0. apache license, apache license")]
    llm.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.licenses(llm, str(tmp_path)).collect()}
    assert got == {1: (5, 1, 0, 0, "mit", "bsd,mit", 1.0), 2: (0, 0, None, None, "", "", 0.0), 3: (11, 2, 7, 9, "apache", "apache,cc-by-nc", 1.0)}


def test_no_documents_give_no_rows(no_docs):
    assert find_licenses(no_docs).collect() == []
