"""Exact copies of texts, with frequent texts handled before the shuffle.

Misra-Gries summaries find the digests that may hold more than a set share of
all rows. Their groups are counted exactly, and the few winners are broadcast, so
that copies of frequent texts are settled where they are read. All other digests
take the ordinary way through a shuffle, where no group can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.batches import documents
from forumlens.sources.shared import kept

#: Digests that a summary holds. At most so many are broadcast.
SLOTS = 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def frequent_values(values: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The frequent values of a one-column string table of n rows, as ``value``.

    Every value in more than 2n / (slots + 1) rows is found, and at most ``slots``
    values are returned: a summary counts a value at most n / (slots + 1) too low
    over all tasks together, and only counts above that bound pass.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).value_counts().to_pylist():
                counts[value["values"]] += value["counts"]
            if len(counts) > slots:
                least = sorted(counts.values(), reverse=True)[slots]
                counts = Counter({value: n - least for value, n in counts.items() if n > least})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["value", "n"])

    bound = values.count() / (slots + 1)
    found = values.mapInArrow(summarise, "value string, n long").groupBy("value").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") > bound).select("value")


def _digests(docs: DataFrame) -> DataFrame:
    """Digest, length and order of each row beside the row itself."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
        # The least of a group stays: most code points, then smallest id, a null id last.
        F.struct((-F.length(text)).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("doc_id")).alias("place"),
        F.struct("*").alias("row"),
    )


def _frequent_groups(rows: DataFrame, slots: int) -> DataFrame:
    """Exact size and winner of each frequent digest: at most ``slots`` rows."""
    found = kept(frequent_values(rows.select("digest"), slots), "frequent-digests")
    groups = rows.join(F.broadcast(found), rows["digest"] == found["value"], "left_semi").groupBy("digest")
    return kept(groups.agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size")), "frequent-groups")


def copy_groups(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The group of every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; a null text
    counts as empty. The longest original text stays, then the smallest id (null
    last). Rows that repeat an id and text are copies that share one answer.
    """
    rows = kept(_digests(docs).select("digest", "place"), "digests")
    frequent = F.broadcast(_frequent_groups(rows, slots))
    settled = rows.join(frequent, "digest")
    # Groups are summed up where they are read, so none of them is gathered.
    others = rows.join(frequent, "digest", "left_anti")
    others = others.join(others.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size")), "digest")
    return settled.unionByName(others).select(
        F.col("place.doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("place").eqNullSafe(F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    Equality and choice are those of ``copy_groups``; of repeated rows one stays.
    """
    rows = _digests(docs)
    frequent = F.broadcast(_frequent_groups(kept(rows.select("digest", "place"), "digests"), slots))
    # Losing copies of frequent texts go here, before their texts are shuffled.
    left = rows.join(frequent, "digest", "left").where("first is null or place <=> first")
    order = Window.partitionBy("digest").orderBy("place")
    return left.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of exact copies that each document belongs to."""
    return copy_groups(documents(spark, root))
