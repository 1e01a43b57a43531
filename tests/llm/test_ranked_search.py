"""Ranked search against a plain scoring of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from forumlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs, queries, count):
    """Scores of all documents, one by one, in whole numbers."""
    held = [(i, Counter(TERM.findall(text.translate(LOWER)))) for i, text in docs if i is not None and text]
    held = [(i, terms, sum(terms.values())) for i, terms in held if terms]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, terms, _ in held for term in terms)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    expected = []
    for item, terms in asked.items():
        scored = []
        for i, counts, n in held:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms if t in counts
            )
            if score > 0:
                scored.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:count], 1)]
    return sorted(expected, key=str)


@pytest.mark.parametrize("block_bytes", [300, 1 << 24])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "SPLITS", 4)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 25)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Élan", "élan", "ÉLAN", "中文", "x_y", "don't", "A1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(200)]
    docs += [(i, docs[3][1]) for i in range(300, 340)]  # equal scores
    docs += [(400, None), (401, ""), (402, " \n,.;"), (None, "w1 w2"), (403, " ".join(rng.choices(words, k=3000)))]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    queries += [(30, docs[3][1]), (31, None), (32, ""), (33, "unheard"), (None, "w1 A1"), (1, "w1 w5 w9"), (1, "w1 w5 w9")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, block int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    found = ranked_search.search(ranked_search.build_index(table), asked).collect()
    assert sorted(map(tuple, found), key=str) == plain_ranking(docs, queries, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), queries).collect() == []
    some = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    assert ranked_search.search(ranked_search.build_index(some), queries.limit(0)).collect() == []
    assert len(ranked_search.search(ranked_search.build_index(some), queries).collect()) == 1
