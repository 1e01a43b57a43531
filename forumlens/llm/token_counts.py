"""Token counts of whole texts by byte-pair merging, without building token ids.

The vocabulary file is a ``tokenizers`` JSON file whose model is a byte-level BPE
with an end-of-word suffix. A word starts as one symbol per byte. A heap holds
its adjacent pairs by merge rank and a linked list its remaining symbols; the
lowest-ranked pair merges until none is left, so a word has as many tokens as it
had symbols less its merges. White space always separates words, and each task
remembers the counts of the strings between white space that it has seen.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.batches import documents, map_batches

TOKEN_LIMIT = 2048
REMEMBERED = 800_000
#: str.split() also splits at the separators U+001C to U+001F, which are no white space in Unicode.
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: The vocabulary's split pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerges:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.size = len(vocab)
        self.inner = [vocab[c] for c in byte_characters()]
        self.final = [vocab[c + suffix] for c in byte_characters()]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.ranks = {vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.seen: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word: its symbols less its merges."""
        data = word.encode()
        size = len(data)
        if size < 2:
            return size
        rank_of, base, merged = self.ranks.get, self.size, self.merged
        symbols = [*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]]
        heap = [
            rank << 32 | at
            for at, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if (rank := rank_of(a * base + b)) is not None
        ]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        tokens = size
        while heap:
            entry = heappop(heap)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            left, gone = symbols[at], after[at]
            # The pair may have changed since it was pushed.
            if left < 0 or gone >= size or rank_of(left * base + symbols[gone]) != rank:
                continue
            symbols[at], symbols[gone] = new, _ = merged[rank], -1
            after[at] = following = after[gone]
            tokens -= 1
            if following < size:
                before[following] = at
                if (rank := rank_of(new * base + symbols[following])) is not None:
                    heappush(heap, rank << 32 | at)
            if (previous := before[at]) >= 0 and (rank := rank_of(symbols[previous] * base + new)) is not None:
                heappush(heap, rank << 32 | previous)
        return tokens

    def _piece(self, piece: str) -> int:
        """Tokens of a string without white space, from memory if it was seen before."""
        seen = self.seen
        if (count := seen.get(piece)) is None:
            words = [piece] if piece.isalpha() else WORDS.findall(piece)
            count = self.word(piece) if words == [piece] else sum(map(self._piece, words))
            if len(piece) <= 64:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen[piece] = count
        return count

    def _plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() has another letter at a word's end
        text = text.lower()
        pieces = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        counts = list(map(self.seen.get, pieces))
        if None in counts:
            counts = [self._piece(piece) if count is None else count for piece, count in zip(pieces, counts)]
        return sum(counts)

    def text(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special is None or not (found := self.special.findall(text)):
            return self._plain(text)
        return len(found) + sum(map(self._plain, self.special.split(text)))


@lru_cache(maxsize=2)
def pair_merges(path: str) -> PairMerges:
    """One instance for each Python worker, so that what it has seen serves later tasks too."""
    return PairMerges(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of the vocabulary file, readable on every executor.
    A null text counts as empty: no bytes and no tokens. Repeated rows and null
    ids come out as they went in, other columns are ignored, and an empty table
    gives an empty one. A text of any length is counted whole.
    """
    text = F.coalesce("text", F.lit(""))

    def make():
        merges = pair_merges(vocabulary)
        return lambda ids, sizes, texts: (ids, sizes, [merges.text(t) for t in texts])

    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text)
    return map_batches(rows, make, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, marking those longer than a training sequence."""
    counts = count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
