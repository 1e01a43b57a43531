"""Access to the typed tables of a dump folder.

Every analysis job takes a Spark session and the folder that holds the line
tables, and builds its inputs from here. Parsing is lazy: each accessor only
decodes the attributes it is asked for, and filters such as a site restriction
are applied to the line scan before any parsing.

A caller that has written the dump's typed tables with
``forumlens.plans.ingest.write_all`` can name their folder as ``typed_root``; the
accessors then read those site-partitioned Parquet tables instead of parsing lines
again, with column and partition pruning. Nothing else changes what is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources import tables as T


class Dump:
    """The line tables under one folder, and their typed views."""

    def __init__(self, spark: SparkSession, root: str, sites: Sequence[str] | None = None,
                 typed_root: str | None = None):
        self.spark = spark
        self.root = root
        self.sites = list(sites) if sites is not None else None
        self.typed_root = typed_root

    def _typed(self, kind: str, columns: Sequence[str] | None, extra: Sequence[str] = ("site", "dump")) -> DataFrame:
        table = self.spark.read.parquet(f"{self.typed_root.rstrip('/')}/{kind}")
        if self.sites is not None:
            table = table.where(F.col("site").isin(self.sites))
        fields = [f.column for f in T.select_fields(kind, columns)]
        if kind == "posts" and "tags" in fields:
            fields.append("tag_list")
        return table.select(*fields, *[c for c in extra if c in table.columns])

    def lines(self, kind: str) -> DataFrame:
        return T.read_lines(self.spark, self.root, kind, self.sites)

    def posts(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Current posts (one row per integer Id), with ``site`` and ``dump``."""
        if self.typed_root:
            return self._typed("posts", columns)
        return T.posts_table(self.lines("posts"), columns)

    def _current(self, kind: str, columns: Sequence[str] | None) -> DataFrame:
        if self.typed_root:
            return self._typed(kind, columns)
        return T.current_records(self.lines(kind), kind, columns)

    def users(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current("users", columns)

    def votes(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current("votes", columns)

    def comments(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current("comments", columns)

    def post_history(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current("post_history", columns)

    def post_links(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current("post_links", columns)

    def badge_awards(self) -> DataFrame:
        if self.typed_root:
            return self._typed("badges", None)
        return T.badge_awards(self.lines("badges"))

    def tagged(self, columns: Sequence[str] | None = None) -> DataFrame:
        return T.tagged_records(T.read_lines(self.spark, self.root, "tagged"), columns)

    def questions(self, columns: Sequence[str] | None = None) -> DataFrame:
        cols = None if columns is None else sorted(set(columns) | {"post_type_id"})
        return self.posts(cols).where(F.col("post_type_id") == 1)

    def answers(self, columns: Sequence[str] | None = None) -> DataFrame:
        cols = None if columns is None else sorted(set(columns) | {"post_type_id"})
        return self.posts(cols).where(F.col("post_type_id") == 2)
