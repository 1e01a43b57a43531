"""Packs documents into training sequences whose sources keep their proportions.

Documents are dealt by hash to shards, and one task packs one shard. In it, every
source has a queue. A window is filled by deficit round-robin: a source earns
tokens by its share and sends documents while its balance covers them. Balances
carry over to the next window and, by the sizes of all shards before, to the next
shard. A shard is one unbroken stream of tokens that is cut into sequences, so only
its last sequence, one of several hundred, can need padding.

The proportions are those of the input, or target weights. Then a document's hash
gives its place among the documents of its source, and the shard at which a stream
with the target weights reaches that place. A source that runs out leaves its part
to the others from there on.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict, deque
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.batches import documents
from forumlens.llm.token_counts import byte_characters
from forumlens.sources.shared import kept

SEQUENCE = 2048
#: Tokens over which each source gets its share.
WINDOW = 16 * SEQUENCE
#: Code points in a shard, about, if no document is longer.
SHARD = 4_000_000
#: Shards whose sizes are summed up together.
BLOCK = 1000
END = 1
#: The vocabulary's split pattern.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs that one library splits in quadratic time.
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")


@lru_cache(maxsize=2)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids under a byte-level vocabulary file of ``tokenizers``, one instance for each Python worker.

    ``tiktoken`` gives the same ids several times faster; texts with very long runs
    of one kind go to ``tokenizers`` itself.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    value = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if LONG_RUN.search(text):
            return _library(path).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def deal(queues: dict, balances: dict, shares: dict, window: int = WINDOW) -> list:
    """Deficit round-robin: the order in which the (size, item) pairs of all queues are sent.

    While all queues hold documents, each window adds its share to every source's
    balance. Queues that run dry leave their part of the window to the others.
    """
    sent, balances = [], dict(balances)
    waiting = {name: deque(queue) for name, queue in queues.items() if queue}
    while waiting:
        total = sum(shares[name] for name in waiting)
        for name in sorted(waiting):
            queue = waiting[name]
            balances[name] += window * shares[name] / total
            while queue and queue[0][0] <= balances[name]:
                size, item = queue.popleft()
                balances[name] -= size
                sent.append(item)
        waiting = {name: queue for name, queue in waiting.items() if queue}
    return sent


def stretches(sizes: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple]:
    """Where the documents of each queue lie in a stream that keeps ``weights`` while queues last.

    Returns (queue, low, high, at, width): the part of the queue between the shares
    ``low`` and ``high`` is spread evenly over ``width`` of the stream from ``at`` on.
    Queues without a weight come after all others, by their sizes.
    """
    left, done, at, found = {q: float(n) for q, n in sizes.items() if n}, defaultdict(float), 0.0, []
    while left:
        open_ = {q: weights[q] for q in left if weights.get(q)} or dict(left)
        turns = {q: left[q] / weight for q, weight in open_.items()}
        turn = min(turns.values())
        width = turn * sum(open_.values())
        for q, weight in open_.items():
            left[q] -= turn * weight
            ends = turns[q] == turn
            share = 1.0 if ends else 1 - left[q] / sizes[q]
            found.append((q, done[q], share, at, width))
            done[q] = share
            if ends:
                del left[q]
        at += width
    return found


def _with_sums_before(sizes: DataFrame) -> DataFrame:
    """Add to ``sizes`` (``queue``, ``shard``, ``bytes``) as ``before`` the bytes of the queue in all earlier shards."""
    sizes = sizes.withColumn("block", F.expr(f"shard div {BLOCK}"))
    blocks = sizes.groupBy("queue", "block").agg(F.sum("bytes").alias("of_block"))
    earlier = F.sum("of_block").over(Window.partitionBy("queue").orderBy("block")) - F.col("of_block")
    inside = F.sum("bytes").over(Window.partitionBy("queue", "block").orderBy("shard")) - F.col("bytes")
    blocks = blocks.select("queue", "block", earlier.alias("earlier"))
    return sizes.join(blocks, ["queue", "block"]).withColumn("before", F.col("earlier") + inside).drop("block", "earlier")


def pack(
    docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, window: int = WINDOW, shard_size: int = SHARD,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Cut all rows of ``docs`` (``doc_id``, ``text``, ``source``) into pieces of sequences of ``sequence`` tokens.

    Returns for each piece ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (2**32 apart between shards) and ``offset``. Each document ends with id 1; a null text is
    that id alone. Null sources share a queue. Repeated rows are packed each, null
    ids too; an empty table gives no pieces. A document of any length is cut
    wherever a sequence ends. Reruns agree.

    ``weights`` gives the proportions of the sources in tokens, in order of
    ``sequence_id``; without it they are those of ``docs``. All rows are packed
    either way. With weights, the driver holds one entry for each source.
    """
    text = F.coalesce("text", F.lit(""))
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    size = F.octet_length(text) + 1
    spark = docs.sparkSession
    share = F.shiftrightunsigned(F.xxhash64("doc_id", text), 11) / F.lit(2.0**53)
    rows = docs.select(
        queue.alias("queue"), share.alias("share"),
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas would round long ids beside a null
        text.alias("text"),
    )
    if weights is None:
        total = docs.agg(F.sum(size)).first()[0] or 0
        place = F.col("share")
    else:
        sizes = dict(docs.groupBy(queue).agg(F.sum(size)).collect())
        total = sum(sizes.values())
        named = {"" if source is None else f"={source}": weight for source, weight in weights.items()}
        parts = spark.createDataFrame(stretches(sizes, named), "queue string, low double, high double, at double, width double")
        rows = rows.join(F.broadcast(parts), "queue").where("share >= low and share < high")
        place = (F.col("at") + (F.col("share") - F.col("low")) / (F.col("high") - F.col("low")) * F.col("width")) / total
    count = 1 + total // shard_size
    rows = rows.select(F.least(F.floor(place * count), F.lit(count - 1)).alias("shard"), "queue", "doc_id", "text")

    # Bytes stand for tokens between shards, so that each text is encoded only once.
    totals = kept(rows.groupBy("shard", "queue").agg(F.sum(F.octet_length("text") + 1).alias("bytes")), "shard-sizes")
    if weights is None:
        parts = totals.groupBy("queue").agg(F.sum("bytes").alias("of_queue")).select(
            "queue", "of_queue", F.lit(0.0).alias("low"), F.lit(1.0).alias("high"), F.lit(0.0).alias("at"), F.lit(float(total)).alias("width")
        )
    else:
        parts = parts.join(totals.groupBy("queue").agg(F.sum("bytes").alias("of_queue")), "queue")
    shards = _with_sums_before(totals.groupBy(F.lit("").alias("queue"), "shard").agg(F.sum("bytes").alias("bytes")))
    reached = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("start") - F.col("at")) / F.col("width")))
    carried = (
        _with_sums_before(totals).join(shards.select("shard", F.col("before").alias("start")), "shard").join(parts, "queue")
        .groupBy("shard", "queue", "bytes", "before")
        .agg(F.sum(reached * (F.col("high") - F.col("low")) * F.col("of_queue")).alias("earned"))
        .select("shard", "queue", "bytes", (F.col("earned") - F.col("before")).alias("balance"))
    )
    carried = kept(carried, "shard-balances")

    def pack_shard(docs: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        encode = encoder(vocabulary)
        docs = docs.sort_values(["doc_id", "text"], kind="stable", na_position="last")
        queues = defaultdict(list)
        for doc_id, name, text in zip(docs["doc_id"], docs["queue"], docs["text"]):
            ids = np.array([*encode(text), END], "<u4")
            queues[name].append((len(ids), (None if pd.isna(doc_id) else int(doc_id), ids)))
        tokens = {name: sum(size for size, _ in queue) for name, queue in queues.items()}
        balances = {name: balance * tokens[name] / size for name, size, balance in zip(carried["queue"], carried["bytes"], carried["balance"])}
        shares = {name: n / sum(tokens.values()) for name, n in tokens.items()}
        pieces, at, first = [], 0, int(docs["shard"].iloc[0]) << 32
        for doc_id, ids in deal(queues, balances, shares, window):
            start = 0
            while start < len(ids):
                part = ids[start : start + sequence - at % sequence]
                pieces.append((doc_id, start, len(part), part.tobytes(), len(ids), first + at // sequence, at % sequence))
                start += len(part)
                at += len(part)
        made = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return made.astype({"doc_id": "Int64"})

    return rows.groupBy("shard").cogroup(carried.groupBy("shard")).applyInPandas(
        pack_shard, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of each document lies in the packed sequences, with a checksum of its ids."""
    return piece_checksums(pack(documents(spark, root), byte_vocabulary()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
