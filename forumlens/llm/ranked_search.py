"""Ranked search of whole texts by the weights of the words they share with a query.

Documents are indexed in blocks of bounded size. Each block holds, for every term, the
documents with the term and how often they hold it. A range-maximum sparse table lies
over the impacts of all these posting lists, so the greatest impact of a term within any
interval of documents is known at once.

A query is answered best first. The sum of its terms' greatest impacts bounds the score
of every document in an interval. The intervals with the greatest bounds are split at the
document of their greatest impact, which is scored, until no interval can hold a document
that belongs among the best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.batches import documents
from forumlens.sources.shared import kept

BEST = 10
#: Bytes of text in a block of the index; a longer text has a block of its own.
BLOCK_BYTES = 1 << 24
#: Intervals split at a time, and query terms answered in one pass over the index.
SPLITS, PASS_TERMS = 96, 200_000
#: Terms are runs of letters and digits; all bytes beyond ASCII belong to them. Only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX = "block long, term string, docs array<int>, counts array<int>, ids array<long>"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.filter(F.split(lower, SEPARATORS), lambda term: term != ""))


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def _postings(ids: np.ndarray, texts: pa.Array) -> dict[str, pa.Array] | None:
    """Posting lists of a block, by term. The empty term stands for all: it has the ids and lengths of the documents."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    folded = data.slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes().translate(TERM_BYTES) if data else b""
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((bounds - bounds[0]).tobytes()), pa.py_buffer(folded))
    words = pc.ascii_split_whitespace(plain)
    flat = words.flatten()
    real = pc.not_equal(flat, "")
    doc = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())[real.to_numpy(zero_copy_only=False)]
    if not len(doc):
        return None
    lengths = np.bincount(doc, minlength=len(texts))
    # Documents of like length stand together, which keeps the bounds of intervals tight.
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    place = np.zeros(len(texts), np.int64)
    place[order] = np.arange(len(order))
    terms = flat.filter(real).dictionary_encode()
    pairs, counts = np.unique(terms.indices.to_numpy().astype(np.int64) * len(order) + place[doc], return_counts=True)
    term, docs = np.divmod(pairs, len(order))
    starts = np.concatenate([[0], np.flatnonzero(np.diff(term)) + 1, [len(term)]])
    first, rest = [0, len(order)], np.full(len(starts) - 1, len(order))
    return {
        "term": pa.concat_arrays([pa.array([""]), terms.dictionary]),
        "docs": _lists(np.concatenate([first[:1], starts + len(order)]), np.concatenate([np.arange(len(order)), docs]).astype(np.int32)),
        "counts": _lists(np.concatenate([first[:1], starts + len(order)]), np.concatenate([lengths[order], counts]).astype(np.int32)),
        "ids": _lists(np.concatenate([first, rest]), ids[order]),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """The written index of ``docs`` (``doc_id``, ``text``): a row for each block and term.

    ``docs`` has the places of documents within the block, ``counts`` how often each
    holds the term. Rows without an id and texts without a term are left out; repeated
    rows are documents of their own. Extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
                part = batch.slice(start, end - start)
                made = _postings(part.column(0).to_numpy(), part.column(1))
                if made:
                    made = {"block": pa.array(np.full(len(made["term"]), block)), **made}
                    yield pa.RecordBatch.from_pydict(made)
                    block += 1
                start = end

    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    return kept(rows.mapInArrow(run, INDEX), "posting-lists")


class Block:
    """The posting lists of one block that the queries need, with a sparse table over their impacts."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        rows = rows.combine_chunks().to_batches()[0]
        terms = rows.column("term").to_pylist()
        whole = terms.index("")
        self.ids = rows.column("ids")[whole].values.to_numpy()
        lengths = rows.column("counts")[whole].values.to_numpy().astype(np.int64)
        norms = 10 + 90 * lengths * n_docs // n_terms
        sizes = rows.column("docs").value_lengths().to_numpy()
        self.docs = rows.column("docs").flatten().to_numpy()
        counts = 1000 * rows.column("counts").flatten().to_numpy().astype(np.int64)
        self.impacts = (1_000_000 * counts // (counts + 8 * norms[self.docs])).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.keys = np.repeat(np.arange(len(sizes)) * len(self.ids), sizes) + self.docs
        self.terms = {term: i for i, term in enumerate(terms) if term}
        self.table = [np.arange(len(self.docs), dtype=np.int32)]
        while 2 << len(self.table) - 1 <= sizes.max(initial=1):
            last, step = self.table[-1], 1 << len(self.table) - 1
            left, right = last[:-step], last[step:]
            self.table.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        width = len(self.docs)
        self.table = np.concatenate([np.pad(row, (0, width - len(row))) for row in self.table])

    def _greatest(self, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals (columns) of posting lists (rows): the sum of the greatest impacts, and the document of the greatest."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        row = level.astype(np.int64) * len(self.docs)
        left = self.table[row + np.minimum(start, len(self.docs) - 1)]
        right = self.table[row + np.maximum(end - (1 << level), 0)]
        a, b = self.impacts[left], self.impacts[right]
        value = np.where(size > 0, weights * np.maximum(a, b), 0)
        top, column = value.argmax(0), np.arange(value.shape[1])
        return value.sum(0), self.docs[np.where(a >= b, left, right)[top, column]]

    def best(self, terms: Iterable[tuple[str, int]], least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` best documents with a score of ``least`` or more, equal ones by id."""
        known = [(self.terms[term], weight) for term, weight in terms if term in self.terms and weight > 0]
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not known:
            return scores, ids
        lists, weights = (np.array(x)[:, None] for x in zip(*known))
        start, end = self.starts[lists], self.starts[lists + 1]
        bounds, middle = self._greatest(start, end, weights)
        while len(bounds):
            take = np.argpartition(-bounds, SPLITS)[:SPLITS] if len(bounds) > SPLITS else np.arange(len(bounds))
            doc, a, d = middle[take], start[:, take], end[:, take]
            b = np.searchsorted(self.keys, lists * len(self.ids) + doc)
            c = b + (self.keys[np.minimum(b, len(self.keys) - 1)] == lists * len(self.ids) + doc)
            made, split = self._greatest(np.hstack([b, a, c]), np.hstack([c, b, d]), weights)
            scores, ids = np.append(scores, made[:len(doc)]), np.append(ids, self.ids[doc])
            order = np.lexsort([ids, -scores])[:count]
            order = order[scores[order] >= least]
            scores, ids = scores[order], ids[order]
            if len(scores) == count:
                least = int(scores[-1])
            stay = np.ones(len(bounds), bool)
            stay[take] = False
            stay &= bounds >= least
            new = np.flatnonzero(made[len(doc):] >= least)
            bounds = np.append(bounds[stay], made[len(doc):][new])
            middle = np.append(middle[stay], split[len(doc):][new])
            start = np.hstack([start[:, stay], np.hstack([a, c])[:, new]])
            end = np.hstack([end[:, stay], np.hstack([b, d])[:, new]])
        return scores, ids


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by block."""
    parts, current = [], None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                if parts and blocks[start] != current:
                    yield pa.Table.from_batches(parts)
                    parts = []
                current = blocks[start]
                parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts)


def term_weights(index: DataFrame, terms: DataFrame, n_docs: int) -> DataFrame:
    """``term`` and ``weight`` of every row of ``terms`` that a document holds: rare terms weigh more."""
    held = index.join(terms, "term", "left_semi").groupBy("term").agg(F.sum(F.size("docs")).alias("held"))
    return held.select("term", F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held") + 1))).alias("weight"))


def search(index: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` best documents for each query.

    ``index`` comes from ``build_index``; ``queries`` has ``item_id`` and ``text``. Rows with
    the same id are one query with the terms of all of them; a null id counts as an id. Queries
    without a term that weighs, and documents without a score above 0, give no rows. Equal
    scores rank by ascending id. Queries are answered in passes of bounded size.
    """
    spark, schema = index.sparkSession, "item_id long, doc_id long, score long"
    all_docs = index.where("term = ''").agg(
        F.sum(F.size("docs")), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c))
    ).first()
    n_docs, n_terms = (int(x or 0) for x in all_docs)
    asked = queries.select(F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    weights = term_weights(index, asked.select("term").distinct(), n_docs)
    asked = kept(asked.join(weights, "term"), "query-terms")
    passes = asked.count() // PASS_TERMS + 1
    found = spark.createDataFrame([], schema)
    for at in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == at)
        items: dict[int | None, list[tuple[str, int]]] = {}
        for item, term, weight in part.select("item_id", "term", "weight").collect():
            items.setdefault(item, []).append((term, weight))
        needed = part.select("term").union(spark.createDataFrame([("",)], "term string")).distinct()
        rows = index.join(needed, "term", "left_semi").repartition("block").sortWithinPartitions("block")
        found = found.union(rows.mapInArrow(_answers(items, n_docs, n_terms, count), schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score"
    )


def _answers(items: dict, n_docs: int, n_terms: int, count: int):
    """A function from the sorted rows of blocks to the best documents of all of them for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for rows in _blocks(batches):
            block = Block(rows, n_docs, n_terms)
            for item, terms in items.items():
                scores, ids = best[item]
                more, more_ids = block.best(terms, int(scores[-1]) if len(scores) == count else 1, count)
                if len(more):
                    scores, ids = np.append(scores, more), np.append(ids, more_ids)
                    order = np.lexsort([ids, -scores])[:count]
                    best[item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            if len(scores):
                yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                      ["item_id", "doc_id", "score"])

    return run


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(documents(spark, root)), spark.read.parquet(f"{root}/benchmark.parquet"))
