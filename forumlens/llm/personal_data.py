"""Personal data in whole texts, and the words that would give it away once it is masked.

Patterns find protected values: e-mail addresses, network addresses, card numbers and
phone numbers. Masking them isn't enough where a word near them, such as the owner's name,
leads back to the same value elsewhere in the corpus. How much a word discloses is measured
by information: the pointwise mutual information of word and value, as a share of the
value's own information content. At 1 the word never occurs without the value.

Words above a threshold are generalised to a placeholder; words that disclose nearly all of
a value are removed. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents
from forumlens.sources.shared import kept

KINDS = ("email", "ip", "card", "phone", "term")
#: A match can start only where a run of its first characters starts, or where the match before it ended:
#: long runs that hold no match are then read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOW_PART = r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
#: Code points on either side of a value whose words count as standing with it.
NEAR = 100
#: A word counts from this many different surroundings of a value, so that copies of one passage prove nothing.
LEAST_CONTEXTS = 3
#: Shares of a value's information from which on a word is generalised, and removed.
GENERALISED, REMOVED = 0.9, 0.99
#: Code points and array entries that are handled together.
CHUNK, GROUP = 4096, 128
NOT_LETTERS = r"[^\p{L}]+"
SPAN = "struct<start: long, kind: int, end: long, value: string, near: string>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _digits(found: Column) -> Column:
    return F.translate(found, " -().+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def added(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of the pattern of ``kind`` is a value of that kind."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike(LOW_PART))
    if kind == "card":
        return let(_digits(found), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _near(before: Column, after: Column) -> Column:
    """The whole words within ``NEAR`` code points of a match, from the texts on its two sides."""
    left = F.when(F.length(before) > NEAR, F.regexp_replace(F.right(before, F.lit(NEAR)), r"^\p{L}+", "")).otherwise(before)
    right = F.when(F.length(after) > NEAR, F.regexp_replace(F.left(after, F.lit(NEAR)), r"\p{L}+$", "")).otherwise(after)
    return F.concat_ws(" ", left, right)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of the values up to each place of an array, starting at 0.

    Appending to an array copies it, so values are combined in groups first: a long
    array takes time in proportion to its length, not to its square.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, start: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            return let(combine(state["at"], value), lambda at: F.struct(at.alias("at"), F.concat(state["all"], F.array(at)).alias("all")))

        state = F.struct(start.alias("at"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(values, state, add, lambda state: state["all"])

    def grouped(groups: Column) -> Column:
        totals = scan(F.transform(groups, lambda group: F.aggregate(group, zero, combine)), zero)
        starts = F.slice(F.concat(F.array(zero), totals), F.lit(1), F.size(groups))
        return F.flatten(F.zip_with(groups, starts, scan))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(GROUP))
    return let(F.transform(firsts, lambda first: F.slice(values, first, F.lit(GROUP))), grouped)


def spans_of(kind: str, text: Column, pattern: Column) -> Column:
    """Spans of the matches of ``pattern`` that are values of ``kind``, by their start in code points."""

    def span(part: Column) -> Column:
        found = part["found"]
        value = F.lower(found) if kind in ("email", "term") else _digits(found) if kind != "ip" else found
        return F.struct(
            (part["end"] - F.length(found)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), part["end"].alias("end"),
            value.alias("value"), _near(part["before"], part["after"]).alias("near"),
        )

    def from_pieces(found: Column) -> Callable[[Column], Column]:
        def spans(pieces: Column) -> Column:
            before, after = F.slice(pieces, F.lit(1), F.size(found)), F.slice(pieces, F.lit(2), F.size(found))
            lengths = F.zip_with(before, found, lambda piece, match: (F.length(piece) + F.length(match)).cast("long"))
            parts = F.arrays_zip(before, found, after, running(lengths, lambda a, b: a + b))
            parts = parts.cast("array<struct<before: string, found: string, after: string, end: long>>")
            return F.transform(F.filter(parts, lambda part: _holds(kind, part["found"])), span)

        return spans

    return let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda found: F.when(F.size(found) == 0, F.array().cast(f"array<{SPAN}>"))
        .otherwise(let(F.split(text, pattern, -1), from_pieces(found))),
    )


def terms_of(text: Column) -> Column:
    """The distinct words of three letters or more, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), NOT_LETTERS), lambda word: F.length(word) > 2))


def protected_values(docs: DataFrame) -> DataFrame:
    """The written ``row``, ``doc_id``, ``text`` and spans of protected values of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    # Most texts hold no sign of most kinds, and a plain search for it is quick.
    signs = {"email": "@", "phone": "+"}
    found = [
        F.when(F.contains(F.col("text"), F.lit(signs.get(kind, ""))), spans_of(kind, F.col("text"), F.lit(pattern)))
        .otherwise(F.array().cast(f"array<{SPAN}>"))
        for kind, pattern in PATTERNS.items()
    ]
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select("*", F.array_sort(F.concat(*found)).alias("spans"))
    return kept(rows.withColumn("row", F.monotonically_increasing_id()), "protected-values")


def disclosing_terms(rows: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``disclosure`` of the words that give protected values away.

    ``rows`` comes from ``protected_values``. With n documents, d of them holding the
    value, t the word and b both near each other, the disclosure is
    log(n * b / (d * t)) / log(n / d).
    """
    mentions = rows.select("row", F.explode("spans").alias("span")).select(
        "row", F.concat_ws(":", "span.kind", "span.value").alias("value"), F.col("span.near").alias("near")
    )
    values = mentions.groupBy("value", "row").agg(F.lit(1)).groupBy("value").agg(F.count(F.lit(1)).alias("value_docs"))
    pairs = (
        mentions.select("value", "row", F.xxhash64("near").alias("context"), F.explode(terms_of(F.col("near"))).alias("term"))
        .groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("both"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    # Words are counted over all documents before they meet the pairs, so only the vocabulary is shuffled.
    words = rows.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
    n = F.lit(float(rows.count()))
    shared = F.log(n * F.col("both") / F.col("term_docs") / F.col("value_docs"))
    known = pairs.join(values, "value").join(words, "term").where(F.col("value_docs") < n)
    return known.select("value", "term", (shared / F.log(n / F.col("value_docs"))).alias("disclosure")).where(
        F.col("disclosure") >= GENERALISED
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind`` as its place
    in ``KINDS``, and ``put``: the text to put in its place. Spans are ordered by start, then
    kind, and those of different kinds may overlap. A word counts as disclosing in the
    documents that hold the value which it gives away. A null text counts as empty, repeated
    rows each give a row, null ids stay null, and extra columns are ignored.
    """
    rows = protected_values(docs)
    disclosing = kept(disclosing_terms(rows), "disclosing-terms")
    private = rows.where(F.size("spans") > 0)
    held = private.select("row", F.explode("spans").alias("span")).select(
        "row", F.concat_ws(":", "span.kind", "span.value").alias("value")
    ).distinct()
    marks = (
        private.select("row", F.explode(terms_of(F.col("text"))).alias("term")).join(disclosing, "term")
        .join(held, ["row", "value"], "left_semi")
        .groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(r")(?!\p{L})"))

    def outside(spans: Column) -> Callable[[Column], Column]:
        return lambda term: ~F.exists(spans, lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))

    def told(span: Column) -> Column:
        removed = F.element_at("terms", span["value"]) >= REMOVED
        return F.struct(span["start"], span["kind"], span["end"], F.when(removed, "").otherwise("[WORD]").alias("put"))

    found = private.join(marks, "row").select(
        "row", F.transform(F.filter(spans_of("term", F.col("text"), pattern), outside(F.col("spans"))), told).alias("more")
    )
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    base = F.transform(
        "spans", lambda span: F.struct(span["start"], span["kind"], span["end"], F.get(names, span["kind"]).alias("put"))
    )
    none = F.array().cast("array<struct<start: long, kind: int, end: long, put: string>>")
    return rows.join(found, "row", "left").select(
        "doc_id", "text", F.array_sort(F.concat(base, F.coalesce("more", none))).alias("spans")
    )


def sanitised(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows of ``find_personal_data``, with every span replaced.

    Overlapping spans are replaced together by what the first of them says.
    """
    chunks = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def cut(chunks: Column, start: Column, end: Column) -> Column:
        """A part of the text, looked up in chunks so that a long text isn't read anew for each span."""
        first = F.floor(start / CHUNK).cast("int")
        parts = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(parts, ""), (start % CHUNK + 1).cast("int"), (end - start).cast("int"))

    def replaced(chunks: Column) -> Column:
        def put(span: Column, at: Column) -> Column:
            return F.when(span["start"] >= at, F.concat(cut(chunks, at, span["start"]), span["put"])).otherwise("")

        def joined(ends: Column) -> Column:
            before = F.concat(F.array(F.lit(0).cast("long")), ends)
            parts = F.zip_with("spans", F.slice(before, F.lit(1), F.size("spans")), put)
            return F.concat(F.array_join(parts, ""), cut(chunks, F.element_at(before, -1), F.length("text").cast("long")))

        return let(running(F.col("spans.end"), lambda a, b: F.greatest(a, b)), joined)

    return found.select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(let(chunks, replaced)).alias("text"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts by kind, a digest of the protected values' spans, and all spans of every document."""

    def of(*kinds: int) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(documents(spark, root)).select(
        "doc_id",
        *(F.size(of(i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])),
        F.sha2(_listed(of(0, 1, 2, 3)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(of(4)).cast("long").alias("n_term"),
    )
