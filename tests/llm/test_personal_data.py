"""Personal data against plain patterns. All names, addresses and numbers are made up for the tests."""

import math
import random
import re
import time

from pyspark.sql import functions as F

from forumlens.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return sorted(
        (m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "", re.ASCII) if holds(kind, m[0])
    )


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, spans string, row string")


def test_spans_equal_plain_patterns(spark):
    parts = [*"a1é\U0001f642@@..--  ++__%()\n", "0", "12", "255", "256", "00001", "4111 1111 1111 1111", "5500-0000-0000-0004",
             "+1 (212) 555-0100", "10.0.0.1", "x.y@mail.example.com", "@b.c", "a@b.c_d@e.f"]
    rng = random.Random(6)
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(0, 16)))) for i in range(4000)]
    texts += [(5000, None), (5001, ""), (None, "1.2.3.4"), (7, texts[7][1])]
    found = personal_data.find_personal_data(table(spark, texts)).collect()
    base = sorted((str(r.doc_id), [(s.start, s.kind, s.end) for s in r.spans if s.kind < 4]) for r in found)
    assert base == sorted((str(i), plain_spans(t)) for i, t in texts)
    assert sum(len(spans) for _, spans in base) > 1000


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "a@b" + ".c" * 150_000, "+1" * 150_000, "+1" + " " * 300_000,
            "1 " * 150_000]
    started = time.time()
    found = personal_data.find_personal_data(table(spark, list(enumerate(runs)))).select("doc_id", F.size("spans").alias("n")).collect()
    assert time.time() - started < 60 and {r.doc_id: r.n for r in found}[4] == 1


def test_words_that_lead_back_to_a_value_are_replaced(spark):
    """Zelenkova stands by one address only; Marten also stands elsewhere, but seldom; common words stay."""
    rng = random.Random(7)
    words = [w + e for w in ("apple", "river", "stone", "cloud", "green") for e in "abcdefgh"]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    texts = [(i, some(30)) for i in range(1000)]
    for i in range(5):
        texts[i] = (i, f"{some(12)} Zelenkova, marten: z@mail.example.com {some(12)}")
    texts[5] = (5, f"Marten {some(9)}")
    copied = f"{some(12)} Copyword z@copied.example.com {some(12)}"
    texts += [(2000 + i, copied) for i in range(20)]
    found = personal_data.find_personal_data(table(spark, texts))
    clean = dict(personal_data.sanitised(found).collect())
    spans = {r.doc_id: r.spans for r in found.collect()}
    for i in range(5):
        before, after = re.split("Zelenkova, marten: z@mail.example.com", texts[i][1])
        assert clean[i] == f"{before}, [WORD]: [EMAIL]{after}"
    assert all(clean[i] == texts[i][1] and not spans[i] for i in range(5, 1000))
    # Copies of one passage are a single surrounding, which proves nothing about its words.
    assert clean[2000] == copied.replace("z@copied.example.com", "[EMAIL]")
    rows = personal_data.protected_values(table(spark, texts))
    share = {r.term: r.disclosure for r in personal_data.disclosing_terms(rows).collect()}
    n = len(texts)
    assert math.isclose(share["marten"], math.log(n * 5 / 6 / 5) / math.log(n / 5)) and math.isclose(share["zelenkova"], 1)


def test_replacing_equals_cutting_in_python(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "CHUNK", 7)
    rng = random.Random(9)
    parts = ["1.2.3.4", " ", "é", "\U0001f642", "a@b.cd", "4111 1111 1111 1111", "word\n", "+4111 1111 1111 1", "."]
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(500)] + [(600, None)]
    found = personal_data.find_personal_data(table(spark, texts))
    clean = dict(personal_data.sanitised(found).collect())
    for r in found.collect():
        text, at, expected = r.text, 0, ""
        for span in r.spans:
            if span.start >= at:
                expected += text[at:span.start] + span.put
            at = max(at, span.end)
        assert clean[r.doc_id] == expected + text[at:]


def test_empty_table(spark):
    assert personal_data.find_personal_data(table(spark, [])).collect() == []
