"""Bounded seeded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_samples(rows: DataFrame, label: str, sizes: list[int], seed: int = 17) -> list[DataFrame]:
    """Disjoint samples of ``rows`` with about ``sizes[i]`` rows of each value of ``label``, or all there are.

    A row's hash with ``seed`` decides, so reruns agree and nothing is shuffled.
    Rows without a label are left out. The driver holds one count for each label.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 40)) / float(1 << 40)
    samples, total = [], sum(sizes)
    for i, size in enumerate(sizes):
        chosen = F.lit(False)
        for value, count in counts.items():
            unit = min(1.0, total / count) / total
            low = sum(sizes[:i]) * unit
            chosen |= (F.col(label) == value) & (place >= low) & (place < low + size * unit)
        samples.append(labelled.where(chosen))
    return samples


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model is fitted on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold
