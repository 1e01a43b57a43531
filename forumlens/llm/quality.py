"""Keeps or drops texts by a learned decision list.

Sequential covering learns one rule after another from labelled statistics: a
conjunction of thresholds grows until it holds bad texts alone, is pruned on other
texts, and is accepted if it still finds nearly only bad ones. What it covers is
set aside before the next rule. The list becomes one conditional Spark expression,
in the order of the rules, and keeps whatever no rule drops.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches
from forumlens.llm.sampling import labelled_samples
from forumlens.sources.shared import kept

#: Labelled texts of each class to learn from, about.
FIT_TEXTS = 5000
#: A rule must be right for this share of the texts it drops, on texts it was not grown on, and drop so many.
LEAST_PRECISION, LEAST_DROPPED = 0.9, 5
THRESHOLDS = 40
COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_marks".split()
#: What rules look at, as Spark expressions over the counts.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
}
SPACE, SYMBOLS, MARKS = b" \t\n\x0b\x0c\r", b"#*$%&|<>", b"!?"
CAPITALS = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words in a run of three that occurs twice or more, its first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    end = total = 0  # words before end are counted
    for at, run in enumerate(runs):
        if times[run] > 1:
            total += at + 3 - max(at, end)
            end = at + 3
    return total


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    data = text.encode("utf-8", "surrogatepass")
    without = lambda signs: len(data) - len(data.translate(None, signs))
    words = data.split()  # bytes split at ASCII white space alone
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - without(SPACE), without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), without(CAPITALS), without(MARKS),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the values of ``COUNTS`` of every row of ``docs`` (``doc_id``, ``text``); a null text has no words."""

    def make():
        return lambda ids, texts: (ids, *zip(*map(text_counts, texts)))

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return map_batches(rows, make, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(condition.holds(rows) for condition in rule)])


def _right(rule: Rule, rows: pd.DataFrame) -> tuple[int, int]:
    """Bad texts among those that the rule covers, and all of those."""
    covered = _covered(rule, rows)
    return int(rows["bad"].to_numpy()[covered].sum()), int(covered.sum())


def _grow(rows: pd.DataFrame) -> Rule:
    """Add the condition that gains most information about bad texts until only those are left."""
    rule: Rule = ()
    while True:
        bad = rows["bad"].to_numpy()
        if bad.all() or not bad.any():
            break
        before, best, gain = np.log2(bad.mean()), None, 0.0
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for threshold in np.unique(np.quantile(values[bad], np.linspace(0, 1, THRESHOLDS))):
                for above in (True, False):
                    condition = Condition(feature, above, round(float(threshold), 4))
                    covered = condition.holds(rows)
                    hits = int(bad[covered].sum())
                    if hits and hits * (np.log2(hits / covered.sum()) - before) > gain + 1e-9:
                        best, gain = condition, hits * (np.log2(hits / covered.sum()) - before)
        if best is None:
            break
        rule, rows = (*rule, best), rows[best.holds(rows)]
    return rule


def learn_rules(rows: pd.DataFrame) -> list[Rule]:
    """The decision list, up to the last rule worth adding, for rows with the columns of ``FEATURES``, ``bad`` (boolean) and ``prune`` (boolean)."""
    rules: list[Rule] = []
    while True:
        growing, pruning = rows[~rows["prune"]], rows[rows["prune"]]
        rule = _grow(growing)

        def worth(length: int) -> float:
            bad, covered = _right(rule[:length], pruning)
            return (2 * bad - covered) / max(covered, 1)

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))]
        bad, covered = _right(rule, pruning)
        if covered < LEAST_DROPPED or bad < LEAST_PRECISION * covered:
            break
        rules.append(rule)
        rows = rows[~_covered(rule, rows)]
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """False where a rule drops the text, in order, else true."""
    cases = " ".join(f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END" if rules else "true")


def fit_rules(counts: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), about ``FIT_TEXTS`` of each, and the counts of their texts.

    The driver gets the statistics of that sample, no texts.
    """
    labels = labels.select("doc_id", F.col("quality").cast("long").alias("quality"))
    (chosen,) = labelled_samples(labels, "quality", [FIT_TEXTS])
    rows = counts.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()),
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) == 0).alias("prune"),
    )
    return learn_rules(rows.toArrow().to_pandas().sort_values("doc_id", ignore_index=True))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    counts = kept(count_words(documents(spark, root)), "word-counts")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counts.select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & rules_expression(fit_rules(counts, labels))).alias("kept")
    )
