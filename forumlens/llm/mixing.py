"""Mixes overlapping sources to target weights by min-cost flow.

Documents are summed up by membership pattern, the set of sources that carry
them. A small flow network then routes the words of each pattern to the quotas
of its sources. Taking a pattern a second or third time costs more than the time
before, so no text repeats while another could serve. Each pattern's share is
met with whole documents in the order of a seeded hash, passing over those too
large for what is left, until no further document fits.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches
from forumlens.sources.shared import kept

#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Times that a text may be taken at most.
PASSES = 3
SEED = 17
#: Hashes lie from 0 to below 2 ** PLACE_BITS; words are summed up in 2 ** STEP_BITS parts of that range, then of one such part.
PLACE_BITS, STEP_BITS = 62, 12
#: Documents looked at one by one in the part in which a pattern's words run out, and again behind it.
WALKED = 1000
#: Membership patterns that the driver holds at most.
PATTERNS = 100_000
RANGES = "array<struct<start: long, end: long, largest: long>>"


def share_targets(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], passes: int = PASSES) -> dict:
    """Split the total size by weight; a target stops at ``passes`` times its source's size and the rest is shared anew."""
    total, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > passes * sizes[s]}
        for s in full or open_:
            targets[s] = float(passes * sizes[s]) if full else left * weights[s] / weight
        open_ -= full or set(open_)
    return targets


def route(capacity: Mapping[tuple, int], quotas: Mapping[Hashable, int], passes: int = PASSES) -> dict[tuple, int]:
    """Words to take of each pattern so that the quotas of its sources are met at least repetition.

    Only taking a pattern again costs anything, so the cheapest augmenting path
    starts with the least repeated pattern: each pass is one maximum flow.
    """
    flow: dict[tuple, int] = defaultdict(int)  # by (pattern, source)
    open_ = dict(quotas)
    carriers = defaultdict(list)
    for pattern in capacity:
        for source in pattern:
            carriers[source].append(pattern)
    for _ in range(passes):
        for start, room in capacity.items():
            while room > 0:
                # Breadth first: pattern to source, or back to a pattern whose words the source can give up.
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    if kind == "p":
                        steps = [("s", source) for source in node]
                    elif open_[node] > 0:
                        end = ("s", node)
                        break
                    else:
                        steps = [("p", pattern) for pattern in carriers[node] if flow[pattern, node] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                if end is None:
                    break
                path, at = [], end
                while at is not None:
                    path.append(at)
                    at = came[at]
                path.reverse()
                edges = list(zip(path, path[1:]))
                moved = min([room, open_[end[1]], *(flow[b[1], a[1]] for a, b in edges if a[0] == "s")])
                for a, b in edges:
                    if a[0] == "p":
                        flow[a[1], b[1]] += moved
                    else:
                        flow[b[1], a[1]] -= moved
                open_[end[1]] -= moved
                room -= moved
    taken: dict[tuple, int] = defaultdict(int)
    for (pattern, _), words in flow.items():
        taken[pattern] += words
    return taken


def _order(source: str | None) -> tuple:
    return source is None, (source or "").encode()


def _cycled(sources: Iterable[str | None], weights: tuple) -> dict:
    return {source: weights[i % len(weights)] for i, source in enumerate(sorted(sources, key=_order))}


def mix(
    docs: DataFrame, weights: tuple = WEIGHTS, seed: int = SEED, passes: int = PASSES, members: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each row of ``docs`` is taken.

    ``docs`` has ``doc_id``, ``text`` and either ``source`` or, where ``members`` names
    it, a column with an array of all sources that carry the document. Returns the rows as ``row`` (a struct
    of all their columns) with ``pattern``, ``size`` (words; a null text has none)
    and ``times``; and the sources with ``source``, ``source_size`` and ``target``.

    The driver holds one entry for each membership pattern; more than ``PATTERNS``
    of them raise a ValueError. A null source is a source of its own and comes last. Repeated rows hash alike and are taken or
    left together. Reruns agree.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(F.array_distinct(members)) if members else F.array("source")
    rows = docs.select(
        F.struct("*").alias("row"),
        pattern.cast("array<string>").alias("pattern"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PLACE_BITS).alias("place"),
    )
    narrow = kept(rows.select("pattern", "size", "place"), "mix-sizes")
    patterns = narrow.groupBy("pattern").agg(F.sum("size").alias("size")).limit(PATTERNS + 1).collect()
    if len(patterns) > PATTERNS:
        raise ValueError(f"documents lie in more than {PATTERNS} different sets of sources; merge rare sources before mixing")
    capacity = {tuple(r["pattern"]): r["size"] for r in patterns}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, size in capacity.items():
        for source in pattern:
            sizes[source] += size
    targets = share_targets(sizes, _cycled(sizes, weights), passes)
    taken = route(capacity, {source: round(target) for source, target in targets.items()}, passes)
    ranges = _pick(narrow, {pattern: taken[pattern] % size for pattern, size in capacity.items() if size})
    picked = spark.createDataFrame(
        [(list(p), taken[p] // capacity[p], found) for p, found in ranges.items()], f"pattern array<string>, whole long, ranges {RANGES}"
    )
    # Arrays with a null element are equal to each other, so a null source joins too.
    more = F.expr("exists(ranges, r -> place between r.start and r.end and size <= r.largest)").cast("long")
    times = F.when(F.col("size") > 0, F.col("whole") + more)
    rows = rows.join(F.broadcast(picked), "pattern", "left").select(
        "row", "pattern", "size", F.coalesce(times, F.lit(0).cast("long")).alias("times")
    )
    sources = spark.createDataFrame(
        [(source, size, targets[source]) for source, size in sizes.items()], "source string, source_size long, target double"
    )
    return rows, sources


def _walk(docs: Iterable[tuple[int, int, int]], start: int, end: int, left: int) -> tuple[list[tuple], int]:
    """Take (place, size, words of all copies) in order as long as they fit; the ranges taken from ``start`` to ``end``, and the words left."""
    ranges, largest = [], left
    for place, same in groupby(docs, key=lambda doc: doc[0]):
        words = sum(words for _, size, words in same if size <= largest)
        if words <= left:
            left -= words
        else:
            ranges.append((start, place - 1, largest))
            start, largest = place + 1, left
    return [*ranges, (start, end, largest)], left


def _pick(narrow: DataFrame, rest: Mapping[tuple, int]) -> dict[tuple, list[tuple]]:
    """For each pattern the ranges of hashes, each with the largest size to take there, that add ``rest`` words.

    Each turn takes all that fits up to the part of the hash range in which the
    words run out. A part with many documents is divided again in the next turn; a
    small one is gone through document by document. What lies behind it and is no
    larger than the words left is for the turns after.
    """
    spark, parts, end_of_places = narrow.sparkSession, 2**STEP_BITS, 2**PLACE_BITS
    widest = PLACE_BITS - STEP_BITS
    ranges: dict[tuple, list[tuple]] = {pattern: [] for pattern in rest}
    open_ = {pattern: (0, left, widest) for pattern, left in rest.items()}
    in_order = Window.partitionBy("pattern").orderBy("cell")

    def make():
        def walk(patterns, starts, ends, lefts, docs):
            found = [
                _walk(((d["place"], d["size"], d["words"]) for d in part), start, end, left)
                for start, end, left, part in zip(starts, ends, lefts, docs)
            ]
            return patterns, ends, *zip(*found)

        return walk

    while open_ := {pattern: state for pattern, state in open_.items() if state[1] > 0 and state[0] < end_of_places}:
        state = spark.createDataFrame([(list(p), *v) for p, v in open_.items()], "pattern array<string>, start long, left long, bits int")
        # The last cell holds all that lies behind the part being divided.
        cell = F.expr(f"least(shiftright(place - start, bits), {parts})")
        fitting = narrow.join(F.broadcast(state), "pattern").where("size > 0 and size <= left and place >= start").withColumn("cell", cell)
        cells = fitting.groupBy("pattern", "left", "cell").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        over = cells.withColumn("through", F.sum("words").over(in_order)).where("through > left")
        behind = F.sum("docs").over(in_order) - F.first("docs").over(in_order)
        edges = over.withColumn("behind", behind).groupBy("pattern").agg(
            F.min("cell").alias("edge"),
            F.max(F.when((F.col("behind") <= WALKED) & (F.col("cell") < parts), F.col("cell"))).alias("last"),
            F.min(F.col("through") - F.col("words")).alias("before"), F.min_by("docs", "cell").alias("docs"),
        )
        found, walks = {tuple(r["pattern"]): r for r in edges.collect()}, []
        for pattern, (start, left, bits) in [*open_.items()]:
            edge = found.get(pattern)
            if edge is None:  # all that is no larger than the words left fits
                ranges[pattern].append((start, end_of_places - 1, left))
                del open_[pattern]
                continue
            at, rest_left = start + (edge["edge"] << bits), left - edge["before"]
            ranges[pattern].append((start, at - 1, left))
            if edge["edge"] == parts:
                open_[pattern] = at, rest_left, widest
            elif edge["docs"] > WALKED and bits:
                open_[pattern] = at, rest_left, max(bits - STEP_BITS, 0)
            else:
                walks.append((list(pattern), at, start + (edge["last"] + 1 << bits) - 1, rest_left))
                del open_[pattern]
        if walks:
            walked = (
                narrow.join(F.broadcast(spark.createDataFrame(walks, "pattern array<string>, start long, end long, left long")), "pattern")
                .where("size > 0 and size <= left and place between start and end")
                .groupBy("pattern", "start", "end", "left", "place", "size").agg(F.sum("size").alias("words"))
                .groupBy("pattern", "start", "end", "left").agg(F.sort_array(F.collect_list(F.struct("place", "size", "words"))).alias("docs"))
            )
            walked = {
                tuple(r["pattern"]): r
                for r in map_batches(walked, make, f"pattern array<string>, end long, ranges {RANGES}, left long").collect()
            }
            for pattern, _, end, left in walks:
                result = walked.get(tuple(pattern))  # none where no document fits any more
                if result is not None:
                    ranges[tuple(pattern)] += map(tuple, result["ranges"])
                    left = result["left"]
                open_[tuple(pattern)] = end + 1, left, widest
    return ranges


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, each as often as it is taken."""
    rows, _ = mix(docs, weights, seed)
    return rows.where("times > 0").select("row", F.explode(F.expr("sequence(1, times)"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    rows, sources = mix(documents(spark, root))
    rows = rows.select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("origin"), "size", "times")
    return rows.join(F.broadcast(sources), F.col("origin").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
