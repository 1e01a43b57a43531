"""Credentials in whole texts, judged by how many owners share them.

Patterns find the candidates. Their hashes are then counted over the whole
corpus by distinct documents and owners: a value that many owners carry was
copied from an example, one that a single owner carries looks live.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches
from forumlens.sources.shared import kept

#: Owners from which on a value counts as widely copied.
COPIED_OWNERS = 3
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: A byte string with "0" for each hexadecimal digit in lower case shows whether a long run exists.
HEX_DIGITS = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
#: Kind, a string that each match holds, pattern. A jwt starts only where a run of its characters starts: long runs are read once.
#: Listed after the kinds assign, access and hex.
MORE_KINDS = (
    ("github", "gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    ("slack", "xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}")),
    ("jwt", "eyJ", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    ("private_key", "PRIVATE KEY-----", re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*")),
)
KINDS = ("assign", "access", "hex", *(kind for kind, _, _ in MORE_KINDS))


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, hash of the secret value) by start, then kind; code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    if b"0" * 32 in text.encode().translate(HEX_DIGITS):
        found += [("hex", *m.span(), m[0]) for m in re.finditer("[0-9a-f]{32,}", text)]
    for kind, part, pattern in MORE_KINDS:
        if part in text:
            found += [(kind, *m.span(), m[0]) for m in pattern.finditer(text)]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [(kind, start, end, hashlib.sha256(value.encode()).hexdigest()) for kind, start, end, value in found]


def find_secrets(docs: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``doc_id``, ``spans``, ``n_copied`` and ``n_live`` of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``spans`` holds structs of kind, start, end and the SHA-256 of the secret
    value. ``n_copied`` counts the document's distinct values that at least
    ``copied_owners`` sources carry, ``n_live`` the others. A null text has no
    spans, null sources count together as one owner, repeated rows each give a
    row, and other columns are ignored.
    """

    def make():
        return lambda ids, sources, texts: (
            ids, sources, [[dict(zip(("kind", "start", "end", "value"), s)) for s in find_spans(t)] for t in texts]
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")))
    span = "struct<kind: string, start: long, end: long, value: string>"
    found = map_batches(rows, make, f"doc_id long, source string, spans array<{span}>")
    found = kept(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    values = found.where(F.size("spans") > 0).select(
        "row", "source", F.explode(F.array_distinct(F.col("spans.value"))).alias("value")
    )
    # Copies within a source collapse before anything is counted across sources.
    owners = (
        values.groupBy("value", "source").agg(F.count(F.lit(1)).alias("documents"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))
    )
    copied = (F.col("owners") >= copied_owners).cast("long")
    judged = values.join(owners, "value").groupBy("row").agg(
        F.sum(copied).alias("n_copied"), F.sum(1 - copied).alias("n_live"), F.max("documents").alias("most_documents")
    )
    return found.join(judged, "row", "left").select(
        "doc_id", "spans", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_copied", "n_live", "most_documents"))
    )


def _of_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts by kind, a digest of the assigned, access and hexadecimal spans, and all spans of every document."""
    base = KINDS[:3]
    return find_secrets(documents(spark, root)).select(
        "doc_id",
        *(F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(_of_kind(*base)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "n_copied", "n_live", "most_documents",
    )
