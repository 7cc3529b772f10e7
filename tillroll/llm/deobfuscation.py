"""Noisy-channel restoration of disguised words.

A disguised word (leetspeak, separators between letters, stretched letters, letters set
apart by spaces) is read as a lattice of what each character may stand for. Viterbi
decoding picks the reading with the best sum of channel cost and letter probability under
a trigram model of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices

# Letters that a digit or sign is often written for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
        "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = "._-*~/\\'`^"
SWAP_COST, DROP_COST, SQUEEZE_COST = 1.5, 1.0, 0.5  # in nats
EDGES = ".,;:!?*$&%#\"'()[]{}<>|-_~"
_DISGUISED = re.compile(r"[^\W\d_].*[^\W_a-z]|[^\w].*[^\W\d_]|\d.*[a-z]|(.)\1\1|\w[_]\w", re.S)

# Symbols of the letter model: 0 ends a word, 1-26 a-z, 27-58 bytes beyond ASCII, 59 digits,
# 60 anything else.
_SYMBOL = np.full(256, 60, np.int64)
_SYMBOL[[0x20, *range(0x09, 0x0E)]] = 0
_SYMBOL[ord("0"):ord("9") + 1] = 59
_SYMBOL[128:] = 27 + (np.arange(128) & 31)
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CELLS = 64 ** 3


def letter_model(docs: DataFrame, column: str = "text") -> np.ndarray:
    """Log probability of a symbol after two others, from every text of `docs`.

    Tasks send their counts of the 64**3 possible trigrams, so what reaches the driver is
    bounded by the alphabet.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in byte_slices(batch, column):
                text = b"  ".join(t or b"" for t in part.column(column).to_pylist())
                s = _SYMBOL[np.frombuffer(b"  " + text + b"  ", np.uint8)]
                total += np.bincount(s[:-2] << 12 | s[1:-1] << 6 | s[2:], minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])],
                                         names=["cell", "n"])

    counted = (docs.select(F.col(column).cast("binary").alias(column))
               .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    counts = np.zeros(CELLS)
    for cell, n in counted.collect():
        counts[cell] = n
    counts = counts.reshape(64, 64, 64)
    pairs = counts.sum(axis=0)
    backed = (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True)
    smoothed = (counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)
    return np.log(smoothed).astype(np.float32)


def _readings(word: str) -> list[list[tuple[str, float]]]:
    """What each character, or run of one character, may stand for, with its cost."""
    lattice = []
    for run in re.finditer(r"(.)\1*", word, re.S):
        char, n = run[1], len(run[0])
        inner = 0 < run.start() and run.end() < len(word)
        letters = [(char, 0.0), *((other, SWAP_COST) for other in LEET.get(char, ""))]
        options = [(c * n, cost) for c, cost in letters] if n < 3 else [
            (c * k, cost + SQUEEZE_COST * k) for c, cost in letters for k in (1, 2)]
        if inner and char in SEPARATORS:
            options.append(("", DROP_COST))
        lattice.append(options)
    return lattice


def restore_word(word: str, model: np.ndarray) -> str:
    """The likeliest plain form of a lower-case word without outer punctuation."""
    paths = {(0, 0): (0.0, ())}
    for options in _readings(word):
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in options:
                x, y, total = a, b, score - cost
                for symbol in _SYMBOL[list(letters.encode())].tolist():
                    total += float(model[x, y, symbol])
                    x, y = y, symbol
                if (x, y) not in after or after[x, y][0] < total:
                    after[x, y] = (total, (text, letters))
        paths = after
    _, text = max(((score + float(model[a, b, 0]), text) for (a, b), (score, text)
                   in paths.items()), key=lambda x: x[0])
    parts = []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def plain_word(word: bytes, model: np.ndarray) -> bytes:
    """A word in lower case, without outer punctuation, restored if it looks disguised."""
    text = word.decode("utf-8", "replace").lower()
    bare = text.strip(EDGES)
    if text[:1] in LEET and text[1:2].isalpha() and len(bare) > 1:
        bare = text.rstrip(EDGES)  # a sign that may stand for the first letter
    if bare.isalpha() and not _STRETCHED.search(bare) or not _DISGUISED.search(bare):
        return bare.encode()
    return restore_word(bare, model).encode()


_STRETCHED = re.compile(r"(.)\1\1")
