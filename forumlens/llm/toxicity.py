"""Toxicity of whole texts by a weighted lexicon that sees through disguises.

Homoglyphs, digits and signs that stand for letters are folded, in texts and
lexicon alike. One Aho-Corasick automaton finds all lexicon words in a text, and
phrases in which a word is harmless cancel it. The weights found, over the length
of the text, give the score.

The lexicon is learned. It holds stems, so that it knows inflected words too, and
words too short for a stem as they are. A stem's weight is how much likelier toxic texts have words with it. A text counts by
the least of the stem's surroundings there, and equal ones count once, so copies of
one text, however often they are labelled, can't bring their own words in.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches
from forumlens.llm.sampling import held_out, labelled_samples
from forumlens.sources.shared import kept

#: Labelled texts of each class to fit on, about.
FIT_TEXTS = 1500
#: Letters of a stem; shorter words count only as whole words.
STEMS = range(4, 9)
#: Toxic texts that must have the stem in surroundings of their own, as a share and a number, and its least weight.
LEAST_SHARE, LEAST_COUNT, LEAST_WEIGHT = 0.02, 3, 2.0
#: So many surroundings are enough, whatever their share: with this weight they are hardly chance.
ENOUGH = 8
#: Phrases in which the words are harmless.
HARMLESS = (
    "trash can", "trash bag", "trash bin", "trash collection", "trash pickup", "white trash bag", "clown fish", "clownfish",
    "idiot proof", "idiot-proof", "pond scum", "soap scum", "sore loser", "scum line", "garbage collection", "kill switch",
)
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвн", "aeopcyxijsdhkmtbh")) | dict(zip("αεικνορτυχ", "aeikvoptux")) | {"ı": "i"}
#: i, l, 1 and | are one letter, since each stands for the others.
DIGITS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
FOLDED = {ord(a): DIGITS.get(b, b) for a, b in HOMOGLYPHS.items()} | {ord(a): b for a, b in DIGITS.items()}
#: Signs are letters only inside a word or at its start.
SIGNS = re.compile(r"(?<=\w)[@$!|]+(?=\w)|(?<!\S)[@$](?=\w)")
SIGN_LETTERS = {ord("@"): "a", ord("$"): "s", ord("!"): "i", ord("|"): "i"}
WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case with every disguised letter as the plain one it stands for."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if any(sign in text for sign in "@$!|"):
        text = SIGNS.sub(lambda found: found[0].translate(SIGN_LETTERS), text)
    return text.translate(FOLDED)


@dataclass
class Lexicon:
    """Weights by folded stem, and the line that turns a text's weight into a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -1.0

    def matcher(self):
        """A function from a text to its weight over its length."""
        automaton = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            automaton.add_word(word, (len(word), weight))
        for phrase in HARMLESS:
            automaton.add_word(fold(phrase), (len(phrase), None))
        automaton.make_automaton()

        def weigh(text: str) -> float:
            text = fold(text)
            found, harmless = [], []
            for last, (size, weight) in automaton.iter(text):
                start, end = last + 1 - size, last + 1
                whole = size >= STEMS[0] or end == len(text) or not text[end].isalnum()
                if whole and (start == 0 or not text[start - 1].isalnum()):
                    (harmless if weight is None else found).append((start, end, weight))
            total = sum(w for a, b, w in found if not any(c <= a and b <= d for c, d, _ in harmless))
            # A word says less in a long text, but far from so many times less.
            return total / log(10 + len(text)) if total else 0.0

        return weigh

    def probability(self, weight):
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(weight, float) + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression, by Newton's method."""
    rows, line = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        gradient = rows.T @ (weight * (y - p)) - 1e-3 * line
        step = np.linalg.solve((rows * (weight * p * (1 - p) + 1e-9)[:, None]).T @ rows + 1e-3 * np.eye(2), gradient)
        line += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def choose_stems(passed: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of stems that begin alike, the one that most texts have, made as long as nearly all of these texts allow; and all short words."""
    chosen = {word: weight for word, (_, weight) in passed.items() if len(word) < STEMS[0]}
    passed = {stem: found for stem, found in passed.items() if stem not in chosen}
    for stem in sorted(passed, key=lambda stem: (len(stem), stem)):
        if not any(stem[:size] in passed for size in range(1, len(stem))):
            longer = [s for s in passed if s.startswith(stem) and passed[s][0] >= 0.95 * passed[stem][0]]
            best = max(longer, key=lambda s: (len(s), s))
            chosen[best] = passed[best][1]
    return chosen


def fit_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``, about ``FIT_TEXTS`` whole texts of each.

    Stems and their surroundings are counted by Spark; the driver gets the stems that
    pass and one number for each text. Without texts of both classes no stem has a weight.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    (chosen,) = labelled_samples(labels, "toxic", [FIT_TEXTS])
    # So few labels go to where the texts are.
    sample = kept(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "labelled-texts")

    def make():
        def surroundings(labels, texts):
            found = set()
            for label, text in zip(labels, texts):
                words, least = ["", *WORD.findall(fold(text)), ""], {}
                for before, word, after in zip(words, words[1:], words[2:]):
                    around = f"{before} {after}"
                    for size in STEMS if len(word) >= STEMS[0] else [len(word)]:
                        if size > len(word):
                            break
                        if around < least.get(stem := word[:size], "\U0010ffff"):
                            least[stem] = around
                found.update((stem, around, label) for stem, around in least.items())
            return list(zip(*found)) or ([], [], [])

        return surroundings

    seen = map_batches(sample.select("toxic", "text"), make, "stem string, around string, toxic long")
    counts = (
        seen.groupBy("stem", "around").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    passed = counts.where(F.col("toxic") >= min(ENOUGH, max(LEAST_COUNT, LEAST_SHARE * toxic))).withColumn("weight", weight)
    lexicon = Lexicon(choose_stems({r["stem"]: (r["toxic"], r["weight"]) for r in passed.where(F.col("weight") >= LEAST_WEIGHT).collect()}))

    def weigh():
        weigh = lexicon.matcher()
        return lambda labels, texts: (labels, [weigh(text) for text in texts])

    found = map_batches(sample.select("toxic", "text"), weigh, "toxic long, weight double").toArrow()
    x, y = found["weight"].to_numpy(), found["toxic"].to_numpy()
    all_ = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # The sample has both classes alike; weights bring their true shares back.
    lexicon.slope, lexicon.offset = _logistic(x, y, np.where(y == 1, all_[1] / toxic, all_[0] / clean))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    A null or empty text has the score of a text without lexicon words. Repeated rows
    and null ids come out as they went in; only the text is looked at, all of it.
    """

    def make():
        weigh = lexicon.matcher()
        return lambda ids, texts: (ids, lexicon.probability([weigh(text or "") for text in texts]))

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four of five folds of the labelled ones."""
    docs = documents(spark, root)
    held = held_out(5, 0)
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    lexicon = fit_lexicon(docs, labels.where(~held))
    scores = score_toxicity(docs, lexicon)
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
