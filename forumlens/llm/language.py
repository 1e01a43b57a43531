"""Language of whole texts by character language models.

Each language has an interpolated Kneser-Ney model over letters: the discounted
count of a letter after the letters before it, plus the discounted mass times the
estimate from a shorter context, where letters count once for each distinct
letter before them. Estimates of all languages lie in sorted arrays of sequence
hashes. A text gets the language with the lowest cross-entropy per letter, and is
rejected when that is far higher than texts of the language have.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import bounded, documents, map_batches
from forumlens.llm.sampling import held_out, labelled_samples

ORDER = 3
DISCOUNT = 0.75
UNKNOWN = "und"
#: Labelled texts for each language to fit on, and others to calibrate rejection on.
FIT_TEXTS, CALIBRATION_TEXTS = 2000, 400
#: A text is rejected when its cross-entropy is over MARGIN times what 99% of its language's texts have...
MARGIN = 2.0
#: ... and, since a few letters can be far from usual by chance, by WIDENING / (letters and spaces) more.
WIDENING = 6.0
#: Code points scored at a time.
SCORED = 400_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in lower case, the text that each belongs to, and its place there.

    Whatever stands between letters becomes one space; each text starts and ends with one.
    """
    lower = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lower])
    letter = _is_letter()[points]
    first = np.ones(len(points), bool)
    first[1:] = letter[:-1] | (owner[1:] != owner[:-1])
    keep = letter | first
    points, owner = np.where(letter, points, 32)[keep].astype(np.uint64), owner[keep]
    starts = np.searchsorted(owner, np.arange(len(texts)))
    return points, owner, np.arange(len(points)) - starts[owner]


def sequence_hashes(points: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 0 to ``order``, the hash of the sequence that ends at each place."""
    hashes = [np.zeros(len(points), np.uint64)]
    for _ in range(order):
        before = np.concatenate([hashes[-1][:1] * 0, hashes[-1][:-1]])
        hashes.append(before * MULTIPLIER + points + np.uint64(1))
    return hashes


def _find(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


@dataclass
class LanguageModels:
    languages: list[str]
    #: By length of the sequence, from 1: sorted hashes and a row of log estimates for each.
    estimates: list[tuple[np.ndarray, np.ndarray]]
    #: By length of the context, from 0: sorted hashes and the log of the mass left for shorter contexts.
    left: list[tuple[np.ndarray, np.ndarray]]
    #: Log estimate of a letter never seen.
    unseen: float
    #: Greatest cross-entropy of accepted texts, by language.
    limits: np.ndarray

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter under each language, and the number of letters and spaces scored.

        Long texts are scored in parts, and so are many texts together.
        """
        parts = [(i, text[at:at + SCORED]) for i, text in enumerate(texts) for at in range(0, max(len(text), 1), SCORED)]
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        while parts:
            sizes = np.cumsum([len(text) for _, text in parts])
            n = max(1, int(np.searchsorted(sizes, SCORED, "right")))
            owners, group = zip(*parts[:n])
            of_group, count = self._scores(list(group))
            np.add.at(sums, list(owners), of_group)
            np.add.at(counts, list(owners), count)
            parts = parts[n:]
        return sums / np.maximum(counts, 1)[:, None], counts

    def _scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the negative log estimates of each text's letters, and their number."""
        points, owner, place = letters(texts)
        order = len(self.estimates)
        hashes = sequence_hashes(points, order)
        scores = np.zeros((len(points), len(self.languages)), np.float32)
        open_ = np.flatnonzero(place > 0)
        for length in range(order, 0, -1):
            ready = place[open_] >= length - 1
            rows = open_[ready]
            keys, values = self.estimates[length - 1]
            at, found = _find(keys, hashes[length][rows])
            scores[rows[found]] += values[at[found]]
            missed = rows[~found]
            keys, values = self.left[length - 1]
            at, found = _find(keys, hashes[length - 1][missed - 1])
            scores[missed[found]] += values[at[found]]
            open_ = np.concatenate([open_[~ready], missed])
        scores[open_] += self.unseen
        count = np.bincount(owner[place > 0], minlength=len(texts))
        sums = np.stack([np.bincount(owner, column, len(texts)) for column in scores.T], axis=1)
        # A text without letters is one space after another.
        return -sums * (count > 1)[:, None], np.where(count > 1, count, 0)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language, its probability and whether the text is rejected."""
        entropy, count = self.entropies([text or "" for text in texts])
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        share = 1 / np.exp(np.maximum(-700, (least[:, None] - entropy) * count[:, None])).sum(axis=1)
        rejected = (count == 0) | (least > self.limits[best] + WIDENING / np.maximum(count, 1))
        known = [self.languages[i] if n else UNKNOWN for i, n in zip(best, count)]
        return known, np.where(count > 0, share, 0.0), rejected


def _model(counts: pd.DataFrame, order: int) -> LanguageModels:
    """Interpolated estimates from the counts of all sequences of ``order`` letters (lang, seq, n)."""
    languages = sorted(counts["lang"].unique())
    counts = counts.assign(lang=counts["lang"].map({name: i for i, name in enumerate(languages)}))
    levels = [counts]
    for _ in range(order - 1):
        # Shorter sequences count the distinct letters that came before them.
        longer = levels[-1]
        levels.append(longer.assign(seq=longer["seq"].str[1:]).groupby(["lang", "seq"], as_index=False).agg(n=("n", "size")))
    levels.reverse()
    unseen = 1.0 / (levels[0]["seq"].nunique() + 1)
    shorter, shorter_names = np.full((1, len(languages)), unseen), pd.Index([""])
    estimates, left = [], []

    def hashed(names: pd.Index, length: int) -> np.ndarray:
        if not length:
            return np.zeros(len(names), np.uint64)
        points = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        return sequence_hashes(points, length)[length][length - 1 :: length]

    def by_hash(names: pd.Index, length: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = hashed(names, length)
        rank = np.argsort(keys)
        return keys[rank], np.log(values[rank]).astype(np.float32)

    for length, level in enumerate(levels, 1):
        names = pd.Index(sorted(level["seq"].unique()))
        contexts = pd.Index(sorted({name[:-1] for name in names}))
        count = np.zeros((len(names), len(languages)))
        count[names.get_indexer(level["seq"]), level["lang"]] = level["n"]
        context = contexts.get_indexer(names.str[:-1])
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        mass = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
        shorter = own + mass[context] * shorter[shorter_names.get_indexer(names.str[1:])]
        shorter_names = names
        estimates.append(by_hash(names, length, shorter))
        left.append(by_hash(contexts, length - 1, mass))
    return LanguageModels(languages, estimates, left, float(np.log(unseen)), np.full(len(languages), np.inf))


def fit_languages(labelled: DataFrame, order: int = ORDER) -> LanguageModels | None:
    """Fit on rows with ``text`` and ``lang``; None if no text has both a language and a letter.

    Sequences are counted where the texts are read and summed up by Spark. The fit
    uses about ``FIT_TEXTS`` whole texts of each language, so the driver holds a
    bounded number of sequences, and rejection about ``CALIBRATION_TEXTS`` others.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), "text", "doc_id").where("text is not null")
    fit, calibration = labelled_samples(rows, "lang", [FIT_TEXTS, CALIBRATION_TEXTS])

    def make():
        def count(names, texts):
            out = []
            for name in set(names):
                points, owner, place = letters([t for n, t in zip(names, texts) if n == name])
                hashes = sequence_hashes(points, order)[order]
                ends = np.flatnonzero(place >= order - 1)
                _, first, n = np.unique(hashes[ends], return_index=True, return_counts=True)
                decoded = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                out += [(name, decoded[end - order + 1 : end + 1], k) for end, k in zip(ends[first].tolist(), n.tolist())]
            return list(zip(*out)) or ([], [], [])

        return count

    counted = map_batches(fit.select("lang", "text"), make, "lang string, seq string, n long")
    counts = counted.groupBy("lang", "seq").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    if counts.empty:
        return None
    models = _model(counts, order)

    def measure():
        def entropy(names, texts):
            least = models.entropies(texts)[0].min(axis=1)
            return names, least

        return entropy

    measured = map_batches(calibration.select("lang", "text"), measure, "lang string, entropy double")
    usual = {r["lang"]: r["usual"] for r in measured.groupBy("lang").agg(F.percentile("entropy", F.lit(0.99)).alias("usual")).collect()}
    most = max(usual.values(), default=np.inf)
    models.limits = np.array([MARGIN * usual.get(name, most) for name in models.languages])
    return models


def predict_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs`` (``doc_id``, ``text``).

    A null text and one without a letter get ``und``, score 0 and are rejected;
    without models all texts are. Repeated rows and null ids come out as they went
    in. Only the text is looked at, all of it.
    """

    def make():
        def predict(ids, texts):
            if models is None:
                return ids, [UNKNOWN] * len(ids), [0.0] * len(ids), [True] * len(ids)
            return ids, *models.predict(texts)

        return predict

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, make, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns.

    Without models no text can be told from another, so texts with letters are an error then.
    """
    if models is None:
        if not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
            raise ValueError("no text with letters has a language label to learn from; label some texts or pass models fitted on others")
        return docs.limit(0)
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            for part in bounded(batch):
                yield part.filter(pa.array(~models.predict(part.column(at).to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by models fitted on three of four folds of the labelled ones."""
    docs = documents(spark, root)
    held = held_out(4, 2)
    predicted = predict_languages(docs, fit_languages(docs.where(~held)))
    return predicted.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")
