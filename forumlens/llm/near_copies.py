"""Near copies of texts by MinHash with tensored banding.

A text is its set of distinct word shingles. Two small collections of hashes are
computed for it, each made of a few minima. Every pair of one hash from either
collection is the key of one hash table, so 2 x SIDE hashes serve SIDE x SIDE
tables. Texts that meet in a table are candidates, and full sets decide.

Each text is first compared with one other: the text that meets most others in the
tables they share, which is likely what a group was copied from. Only where a table
still holds texts of different components are those compared with each other, so a
large group of near copies costs about one comparison for each text. A bitmap of each
set bounds what two sets can share, so pairs that can't reach the similarity are
dropped inside the join, before their sets are read. For what is left of the large sets,
a second bitmap that grows with the set decides likewise.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches
from forumlens.operators.graph import connected_components
from forumlens.sources.shared import kept

#: Hashes in each collection, and minima in each hash. At a similarity of 0.8 a pair
#: meets with a probability of 99.8%, at 0.85 of 99.98%.
SIDE, MINIMA = 10, 3
#: Percent of the union that linked texts share at least.
SIMILARITY = 80
#: 64-bit words in a set's bitmap.
BITMAP = 16
#: Bytes of text whose words are hashed at a time.
HASHED = 1 << 20
SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, words apart by ASCII white space."""
    data, at, parts = b" " + text.encode("utf-8", "surrogatepass").lower() + b" ", 0, []
    while at < len(data) - 1:
        # Each part begins and ends with white space; a longer word makes its part longer.
        end = SPACE.search(data, min(at + HASHED, len(data) - 1)).start()
        parts.append(_word_hashes(np.frombuffer(data, np.uint8, end + 1 - at, at)))
        at = end
    return np.concatenate(parts)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words between the white space at both ends of ``data``."""
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # Differences of a running sum over bytes times powers give each word's polynomial.
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])
    return _mixed((sums[ends - 1] - sums[starts - 1]) * inverses[starts])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (MULTIPLIER, INVERSE))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words has none."""
    hashes = word_hashes(text or "")
    words = min(words, len(hashes))
    if not words:
        return hashes
    run = np.full(len(hashes) - words + 1, words, np.uint64)
    for i in range(words):
        run = _mixed(run * MULTIPLIER + hashes[i : len(hashes) - words + 1 + i])
    return np.unique(run)


def tensor_hashes(found: np.ndarray) -> np.ndarray:
    """The two collections of hashes, one after the other."""
    n = 2 * SIDE * MINIMA
    factors = _mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    minima = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        minima = np.minimum(minima, _scattered(found[at : at + 4096, None], factors).min(axis=0))
    minima = minima.reshape(2 * SIDE, MINIMA)
    out = np.zeros(2 * SIDE, np.uint64)
    for column in minima.T:
        out = _mixed(out * MULTIPLIER + column)
    return out.view(np.int64)


def _scattered(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    x = values * factors
    return (x ^ (x >> np.uint64(32))) * factors


def parity_bitmap(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    A shingle that two sets share leaves both bitmaps alike there, so bitmaps differ in
    no more bits than the sets have shingles of their own.
    """
    odd = np.bincount((found % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sized_bitmap(found: np.ndarray) -> bytes:
    """As ``parity_bitmap``, with a bit or more for each shingle."""
    size = max(64 * BITMAP, 1 << len(found).bit_length())
    odd = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def bits_apart(one: bytes, other: bytes) -> int:
    """Bits in which two bitmaps differ; the longer one is folded first, which keeps parity."""
    a, b = (np.frombuffer(bits, np.uint8) for bits in (one, other))
    least = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, least), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def near_copies(docs: DataFrame, words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """The group of every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when they share at least ``similarity`` percent of their
    shingles of ``words`` words. ``component_id`` is the smallest id that links lead
    to; that document is kept. A null text and one without words have no shingles and
    no links. Rows that share an id count as one document; rows without an id are
    not compared, have a null ``component_id`` and are kept. Other columns are ignored.
    """

    def sign():
        def signed(ids, texts):
            sets = [shingles(text, words) for text in texts]
            return (
                ids, [len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                [tensor_hashes(s) if len(s) else None for s in sets], [parity_bitmap(s) for s in sets],
            )

        return signed

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = map_batches(rows, sign, "doc_id long, n_shingles long, same binary, hashes array<long>, bits array<long>")
    signed = kept(signed, "shingle-sets")
    # Texts with the same set are one node from here on.
    nodes = kept(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("hashes").alias("hashes"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")),
        "shingle-nodes",
    )
    links = _links(docs, nodes, words, similarity)
    components = connected_components(links, "a", "b")
    named = nodes.select("same", "node").join(components, nodes["node"] == components["vertex"], "left")
    named = named.select("same", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _links(docs: DataFrame, nodes: DataFrame, words: int, similarity: int) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) with enough shingles in common, enough of them to connect all that links connect."""
    first = nodes.select("node", "n", "hashes", F.posexplode(F.slice("hashes", 1, SIDE)).alias("i", "x"))
    keys = first.select("node", "n", "i", "x", F.posexplode(F.slice("hashes", SIDE + 1, SIDE)).alias("j", "y"))
    keys = keys.select(F.xxhash64("i", "j", "x", "y").alias("key"), "node", "n")
    tables = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # Only entries of tables that hold two nodes or more are kept: few rows beside all keys.
    shared = kept(keys.join(tables, "key"), "shared-keys")
    # The text that a group was copied from meets more others than its copies do.
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    shared = kept(shared.drop("size").join(met, "node"), "ranked-keys")

    def gather():
        def gathered(ids, texts):
            found = [shingles(text, words) for text in texts]
            return ids, [x.tobytes() for x in found], [len(x) for x in found], [sized_bitmap(x) for x in found]

        return gathered

    wanted = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = kept(map_batches(texts.join(wanted, "doc_id"), gather, "node long, found binary, n long, bits binary"), "candidate-sets")

    def compare():
        def alike(a, b, left, right):
            pairs = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(left, right)]
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs]
            same = [100 * n >= similarity * (len(x) + len(y) - n) for n, (x, y) in zip(common, pairs)]
            return a, b, same

        return alike

    def sift():
        def near(a, b, n_a, n_b, bits_a, bits_b):
            most = [(100 - similarity) * (x + y) for x, y in zip(n_a, n_b)]
            return a, b, [(100 + similarity) * bits_apart(x, y) <= m for x, y, m in zip(bits_a, bits_b, most)]

        return near

    def promising(pairs: DataFrame) -> DataFrame:
        """The pairs that the bitmaps by size don't rule out; those take a 64th of the room of the sets."""
        one, other = (sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
        both = pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
        return map_batches(both, sift, "a long, b long, near boolean").where("near").select("a", "b")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        one, other = (sets.select(F.col("node").alias(c), F.col("found").alias(f"of_{c}")) for c in "ab")
        both = pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
        return kept(map_batches(both, compare, "a long, b long, same boolean").where("same").select("a", "b"), name)

    leaders = shared.groupBy("key").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("leader"))
    led = shared.join(leaders, "key").where("node <> leader").groupBy("node", "leader").count()
    led = led.groupBy("node").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader"))
    links = linked(led.select(F.col("node").alias("a"), F.col("leader").alias("b")), "links-to-leaders")
    tops = connected_components(links, "a", "b")
    named = shared.join(tops, shared["node"] == tops["vertex"], "left").select(
        "key", "node", "n", F.coalesce("component", "node").alias("top")
    )
    mixed = named.groupBy("key").agg(F.min("top").alias("least"), F.max("top").alias("most")).where("least < most")
    open_ = kept(named.join(mixed.select("key"), "key").join(nodes.select("node", "bits"), "node"), "open-keys")
    a, b = (open_.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "top", "bits"))) for side in "ab")
    # Sets that differ more in size, or in more shingles, than the similarity allows can't be linked.
    apart = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(BITMAP))
    near = (
        f"top_a < top_b and 100 * least(n_a, n_b) >= {similarity} * greatest(n_a, n_b) "
        f"and {100 + similarity} * ({apart}) <= {100 - similarity} * (n_a + n_b)"
    )
    others = a.join(b, "key").where(near).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    return links.unionByName(linked(promising(others), "links-to-others"))


def drop_near_copies(docs: DataFrame, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without those that link to a document with a smaller id, directly or through others."""
    dropped = near_copies(docs, words).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four of five word pairs."""
    return near_copies(documents(spark, root), words=2)
