"""The queries over document tables, and the corpus pipeline, on a small folder of made-up documents."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

import corpus_pipeline
from forumlens.llm import language, mixing, packing, quality, secrets, token_counts, toxicity
from forumlens.sources.shared import kept

#: Secrets are invented for the tests.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this have from".split(),
    "fr": "le la de un et être à il avoir ne je son que se qui ce dans en du elle au".split(),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, rows = random.Random(12), []
    for i in range(400):
        lang = "en" if i % 3 else "fr"
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(60, 200)))
        if i % 10 == 0:
            text += f' password = "{rng.randbytes(9).hex()}" AKIA{rng.randbytes(8).hex().upper()} {rng.randbytes(20).hex()} secret:short'
        rows.append((i, text, None if i % 7 == 0 else lang, f"s{i % 4}" if i % 9 else None, len(text)))
    rows += [(1000 + i, re.sub(" ", "  ", rows[5][1]), "en", "s1", 0) for i in range(5)]  # copies but for white space
    rows += [(2000, rows[7][1] + " once more", "en", "s2", 0), (2001, None, None, "s0", None), (2002, "", "en", None, 0), (2003, "ab ab ab ab", "en", "s1", 0),
             (2004, "привет мир " * 40, None, "s1", 0)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 6 == 0)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {r[0]: r for r in rows}


def test_token_limits(spark, corpus):
    root, rows = corpus
    got = token_counts.document_token_counts(spark, root).collect()
    assert {r.doc_id for r in got} == set(rows) and all(r.over_limit == (r.n_tokens > 2048) for r in got)
    assert all(r.n_bytes == len((rows[r.doc_id][1] or "").encode()) for r in got)


def test_secrets_equal_plain_patterns(spark, corpus):
    root, rows = corpus
    for r in secrets.document_secrets(spark, root).collect():
        found = sorted(
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, good)) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, rows[r.doc_id][1] or "") if good(m)
        )
        assert r.base_sha256 == hashlib.sha256(",".join(span for _, _, span in found).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(i == kind for _, i, _ in found) for kind in range(3))


def test_pieces_cover_every_document(spark, corpus):
    root, rows = corpus
    encode, pieces, sequences = packing.encoder(packing.byte_vocabulary()), defaultdict(list), defaultdict(list)
    for r in packing.document_pieces(spark, root).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, row in rows.items():
        ids = [*encode(row[1] or ""), 1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048


def test_held_out_folds(spark, corpus):
    root, rows = corpus
    got = language.document_languages(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got) and len(got) == len(rows)
    known = [(r.lang_pred, rows[r.doc_id][2]) for r in got if r.held_out and rows[r.doc_id][2] and rows[r.doc_id][1]]
    assert sum(a == b for a, b in known) >= 0.95 * len(known) > 0
    toxic = toxicity.document_toxicity(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in toxic)


def test_base_quality(spark, corpus):
    root, rows = corpus
    for r in quality.document_quality(spark, root).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_mix_stays_near_its_targets(spark, corpus):
    root, rows = corpus
    got = mixing.document_mix(spark, root).collect()
    taken, target = Counter(), {}
    for r in got:
        source = rows[r.doc_id][3]
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken <= 3 * r.size == 3 * len((rows[r.doc_id][1] or "").split())
    assert all(abs(taken[source] - target[source]) <= 0.02 * target[source] + 100 for source in target) and len(got) == len(rows)


def test_the_pipeline_runs_its_stages_in_order(spark, corpus):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept(stage(spark, docs, root), name)
        left[name] = docs
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in left.items()}
    assert 2004 not in ids["known_languages"] and 5 in ids["known_languages"]
    assert len(ids["without_copies"] & {5, *range(1000, 1005)}) == 1 and len(ids["without_near_copies"] & {7, 2000}) == 1
    assert ids["packed"] == ids["mixed_sources"] <= ids["without_near_copies"] <= ids["without_copies"] <= ids["known_languages"] < set(rows)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.iterdir())
    assert corpus_pipeline.run(spark, root).count() == left["packed"].count()
    # No intermediate table stays; checkpoints (rdd-...) are Spark's own to clean.
    assert [name for path in set(folder.iterdir()) - before if (name := path.name.partition("-")[0]) != "rdd"] == ["prepared"]
