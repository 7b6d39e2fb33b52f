"""Toxicity scores that see through disguised spelling.

A noisy channel turns words into what a reader sees: letters become look-alike digits and
signs, get repeated, or are set apart.  A character language model of the whole corpus says
which letters were meant; a linear classifier then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import stored

# Letters that each sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "tl", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "#": "h", "*": "aeiou",
}
SYMBOLS = 27  # word boundary and a to z
LOOKALIKE_COST, REPEAT_COST, GAP_COST = 1.0, 0.2, 0.1
# Look-alikes anywhere, or a letter doubled.
DISGUISED = re.compile(rf"[{re.escape(''.join(LOOKALIKES))}]|([a-z])\1|^(?:[a-z0-9][.*_-]+){{3,}}[a-z0-9]$")
SPACED = re.compile(r"(?<![^\s])[^\W_](?:[ .*_-]+[^\W_]){3,}(?![^\s.,!?])")
EDGES = "\"'`.,;:?!()[]{}<>|*%&#$-_/\\~=+^"
PLAIN_EDGES = "".join(c for c in EDGES if c not in LOOKALIKES)
SINGLES = frozenset(ascii_lowercase + digits)
PORTION = 1 << 18  # characters that are worked on at once
POWER, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd multipliers of hashes modulo 2 ** 64

# Symbol of each byte: 1 to 26 for letters in either case, 0 for white space and edges, 27 for all others.
SYMBOL_OF = np.full(256, SYMBOLS, np.int32)
SYMBOL_OF[list(f"{whitespace}{EDGES}".encode())] = 0
SYMBOL_OF[list(ascii_lowercase.encode())] = SYMBOL_OF[list(ascii_uppercase.encode())] = range(1, SYMBOLS)


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, nulls as empty ones, in lists of bounded length; a longer text comes alone."""
    part, held = [], 0
    for text in texts:
        text = text.as_py() or ""
        if part and held + len(text) > PORTION:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def letter_windows(data: np.ndarray) -> np.ndarray:
    """Counts of four-letter windows in UTF-8 bytes, the first three of which only lead in.

    A word starts after three boundaries, whatever comes before it.  Windows with digits or
    letters beyond a-z do not count.
    """
    codes = SYMBOL_OF[data]
    letter, first = codes[3:], codes[2:-1]
    second = np.where(first == 0, 0, codes[1:-2])
    third = np.where(second == 0, 0, codes[:-3])
    counted = ((letter > 0) | (first > 0)) & (np.maximum(np.maximum(letter, first), np.maximum(second, third)) < SYMBOLS)
    windows = ((third * SYMBOLS + second) * SYMBOLS + first) * SYMBOLS + letter
    return np.bincount(windows[counted], minlength=SYMBOLS ** 4)


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-letter windows over all texts of a partition."""
    total = np.zeros(SYMBOLS ** 4, np.int64)
    for batch in batches:
        for texts in portions(batch.column(0)):
            data = np.frombuffer("\n".join(["\n\n", *texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)
            for start in range(0, len(data) - 3, PORTION):
                total += letter_windows(data[start:start + PORTION + 3])
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])


def letter_costs(docs: DataFrame, text: str) -> np.ndarray:
    """-log P(letter | three letters before) from the words of all documents, smoothed by shorter contexts.

    The table has 27 to the power 4 entries whatever the corpus holds.
    """
    counts = (docs.select(text).mapInArrow(count_letters, "letters long, n long")
              .groupBy("letters").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(SYMBOLS ** 4)
    table[counts["letters"].to_numpy()] = counts["n"].to_numpy()
    table = table.reshape((SYMBOLS,) * 4)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(4):
        n = table.sum(axis=tuple(range(3 - order))) if order < 3 else table
        kinds = (n > 0).sum(axis=-1, keepdims=True) + 1
        chance = (n + kinds * chance) / (n.sum(axis=-1, keepdims=True) + kinds)
    return -np.log(chance).astype(np.float32)


def restore(seen: str, costs: np.ndarray) -> str:
    """The likeliest a-z word behind ``seen``: Viterbi over the lattice of letters each character may stand for.

    A state is the last three letters.  A character may stand for a letter, repeat the one
    before it, or, if it is no letter, merely set letters apart.
    """
    paths: dict[tuple[int, int, int], tuple[float, str]] = {(0, 0, 0): (0.0, "")}
    before = ""
    for char in seen:
        letter = "a" <= char <= "z"
        readings = [(char, 0.0)] if letter else [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(char, "")]
        after: dict[tuple[int, int, int], tuple[float, str]] = {}
        for (a, b, c), (cost, word) in paths.items():
            steps = [((b, c, ord(r) - 96), cost + extra + float(costs[a, b, c, ord(r) - 96]), word + r)
                     for r, extra in readings]
            if char == before and word and (not letter or word[-1] == char):
                steps.append(((a, b, c), cost + REPEAT_COST, word))
            if not letter:
                steps.append(((a, b, c), cost + (GAP_COST if char in " .*_-" else 3.0), word))
            for state, total, text in steps:
                if state not in after or total < after[state][0]:
                    after[state] = (total, text)
        paths, before = after or paths, char
    return min((cost + float(costs[a, b, c, 0]), word) for (a, b, c), (cost, word) in paths.items())[1]


class Reader:
    """Restores the words of texts and turns them into hashed features."""

    def __init__(self, costs: np.ndarray, buckets: int):
        self.costs, self.buckets = costs, buckets
        self.remembered = lru_cache(1 << 17)(self.readings)

    def __reduce__(self):
        return Reader, (self.costs, self.buckets)

    def readings(self, word: str) -> tuple[str, ...]:
        """The word as spelled, without its edges, and the likeliest word behind it if that is another.

        Both count, because a sign may be punctuation and a doubled letter may be meant.
        """
        core = word.lstrip(EDGES.replace("$", "")).rstrip(EDGES)
        seen = word.strip(PLAIN_EDGES)
        meant = restore(seen, self.costs) if seen.isascii() and DISGUISED.search(seen) else core
        return tuple(w for w in dict.fromkeys((core, meant)) if w)

    def words(self, text: str) -> list[str]:
        """Readings of the distinct words of a whole text in lower case; letters set apart are joined again."""
        text = text.lower()
        words = set(text.split())
        if len(words & SINGLES) > 2:
            words = set(SPACED.sub(lambda m: re.sub(r"[ .*_-]", "", m[0]) if m[0].isascii() else m[0], text).split())
        return list(chain.from_iterable(map(self.remembered, words)))

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and bucket of every feature: words, and their windows of five bytes with both ends marked."""
        words = [self.words(text) for text in texts]
        ends = np.cumsum([0, *map(len, words)])
        data = np.frombuffer("\n".join(["", *chain.from_iterable(words), *[""] * 4]).encode("utf-8", "surrogatepass"), np.uint8)
        mark = data == ord("\n")  # stands before and after each word
        marks = np.flatnonzero(mark)[:ends[-1] + 1]
        wide = data[:-3].astype(np.uint64)
        windows = sum((data[i:len(data) - 4 + i].astype(np.uint64) << np.uint64(8 * i) for i in range(5)), np.uint64(0))
        inside = ~(mark[1:-3] | mark[2:-2] | mark[3:-1])
        powers = np.cumprod(np.full(len(wide), POWER, np.uint64))
        undo = np.cumprod(np.full(len(wide), pow(POWER, -1, 1 << 64), np.uint64))
        whole = np.add.reduceat(wide * powers, marks[:-1]) * undo[marks[:-1]] if len(marks) > 1 else windows[:0]
        number = np.arange(len(texts))
        hashes = np.concatenate([windows[inside], whole]) * np.uint64(MIX) >> np.uint64(32)
        return (np.concatenate([np.repeat(number, np.diff(marks[ends]))[inside], np.repeat(number, np.diff(ends))]),
                (hashes % np.uint64(self.buckets)).astype(np.int64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = 20_000, buckets: int = 1 << 18) -> dict:
    """Learn the letters of all ``docs`` and a classifier from labelled ones.

    ``sample`` bounds the labelled rows that the classifier is fitted on (the first by a hash
    of their id, so the choice is stable).  Without both labels every score is the share of
    label 1, or 0.
    """
    costs = letter_costs(docs, text)
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
              .filter("label in (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(sample))
    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    reader = Reader(costs, buckets)

    @F.udf(VectorUDT())
    def vector(text: str | None):
        found, counts = np.unique(reader.features([text or ""])[1], return_counts=True)
        return Vectors.sparse(buckets, found, counts.astype(float))

    rows = stored(marked.repartition("id").select("label", vector("text").alias("features")), "toxicity-examples")
    shares = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).first()
    if not shares["n"] or shares["ones"] in (0, shares["n"]):
        ones = (shares["ones"] or 0) / (shares["n"] or 1)
        return {"costs": costs, "weights": np.zeros(buckets, np.float32), "bias": 50.0 * (2 * ones - 1)}
    fitted = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False, tol=1e-5).fit(rows)
    return {"costs": costs, "weights": fitted.coefficients.toArray().astype(np.float32), "bias": fitted.intercept}


def toxicity(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id as ``id`` and ``score``, from 0 to 1; higher is likelier toxic.

    Whole texts count, every distinct word once.  Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        reader = Reader(model["costs"], len(model["weights"]))
        weights = np.round(model["weights"] * 2.0 ** 32)  # whole numbers add up to the same sum in any order
        for batch in batches:
            sums = [np.empty(0)]
            for texts in portions(batch.column(1)):
                rows, found = reader.features(texts)
                sums.append(np.bincount(rows, weights[found], len(texts)) / 2.0 ** 32)
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model["bias"], -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
