"""Text features, classifiers, graph operators and sketches against brute-force Python versions."""

import math
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

import brute
from forumlens.functions.columns import clean_body
from forumlens.operators.graph import connected_components, pagerank
from forumlens.plans import classify

PLAIN = regex.compile(r"[\p{L}\p{N}_]+\n?")
TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


def py_clean(body):
    return " ".join(p for p in body.split(" ") if PLAIN.fullmatch(p))


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """32-bit MurmurHash3 (x86) as a signed int."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _questions(root):
    tagged = brute.tables(root)["tagged"]
    q = tagged[(tagged.post_type_id == 1) & tagged.body.notna()]
    train = q[(q.split == "train") & q.tags.notna()]
    return train, q[q.split == "test"]


def test_clean_body_example(spark):
    df = spark.createDataFrame([("<p>How do I fit a naïve model, in R?</p>",), ("",), ("word\n next",)], "b string")
    got = [r[0] for r in df.select(clean_body(F.col("b"))).collect()]
    assert got == ["do I fit a naïve in", "", "word\n next"]


def test_clean_bodies_match_python(spark, small_root):
    got = {(r.split, r.id): r.clean_body for r in classify.clean_bodies_job(spark, small_root).collect()}
    tagged = brute.tables(small_root)["tagged"]
    want = {(r.split, r.id): py_clean(r.body) for r in tagged.itertuples() if r.body is not None}
    assert got == want


def test_top_tag_labels_match_python(spark, small_root):
    train, _ = _questions(small_root)
    counts = Counter(t.lower() for tags_ in train.tags for t in brute.tag_list(tags_))
    top = {t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]}
    want = {r.id: int(any(t.lower() in top for t in brute.tag_list(r.tags))) for r in train.itertuples()}
    got = {r.id: r.label for r in classify.top_tag_labels_job(spark, small_root).collect()}
    assert got == want


def test_hashed_term_counts_match_murmur3(spark, small_root):
    train, test = _questions(small_root)
    want = {}
    for split, frame in (("train", train), ("test", test)):
        for r in frame.itertuples():
            tokens = regex.split(r"\s", py_clean(r.body).lower())
            while len(tokens) > 1 and tokens[-1] == "":
                tokens.pop()
            for tok in tokens:
                key = (split, r.id, murmur3_32(tok.encode("utf-8")) % 262144)
                want[key] = want.get(key, 0) + 1
    got = {(r.split, r.id, r.bucket): r.n for r in classify.hashed_term_counts_job(spark, small_root).collect()}
    assert got == want


def test_tfidf_matches_python(spark, small_root):
    train, test = _questions(small_root)
    docs = {("train", r.id): TERM.findall(py_clean(r.body).lower()) for r in train.itertuples()}
    docs.update({("test", r.id): TERM.findall(py_clean(r.body).lower()) for r in test.itertuples()})
    n = len(train)
    df = Counter(t for (s, _), terms in docs.items() if s == "train" for t in set(terms))
    vocab = {t: d for t, d in df.items() if 0.01 * n <= d <= 0.98 * n}
    got_vocab = {r.term: r.df for r in classify.body_term_counts_job(spark, small_root).collect()}
    assert got_vocab == vocab
    want = {}
    for key, terms in docs.items():
        tf = Counter(t for t in terms if t in vocab)
        w = {t: c * (math.log((1 + n) / (1 + vocab[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            want[(*key, t)] = v / norm
    got = {(r.split, r.id, r.term): r.weight for r in classify.body_tfidf_job(spark, small_root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_classifiers_predict_every_test_question_and_reach_auc(spark, small_root):
    _, test = _questions(small_root)
    for job in (classify.top_tag_logistic_job, classify.top_tag_tfidf_linear_job):
        rows = job(spark, small_root).collect()
        assert [r.id for r in rows] == sorted(test.id)
        assert {r.prediction for r in rows} <= {0, 1}
    auc = {r.model: r for r in classify.holdout_auc_job(spark, small_root).collect()}
    assert auc["logistic"].auc >= 0.7 and auc["tuned"].auc >= 0.7
    report = classify.tuning_report_job(spark, small_root).collect()
    assert len(report) == 4 and sum(r.is_best for r in report) == 1
    best = max(report, key=lambda r: r.mean_auc)
    assert best.is_best


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_on_long_chains(spark):
    # A 200-link chain given in shuffled direction, a star and a self-link.
    edges = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(200)] + [(500, 500 + k) for k in range(1, 30)] + [(900, 900)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def _within(est, exact):
    return est == exact if exact < 10 else abs(est - exact) <= 0.05 * exact
