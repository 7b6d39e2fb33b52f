"""Vectors compressed to one small code per part, learned and applied in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import stored

LARGEST = 1 << 27  # scaled components beyond this could overflow a squared distance summed over a vector
BLOCK = 2048  # vectors measured at once
SALTS = 16


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if any is null, not finite or beyond ``LARGEST``."""
    def outside(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x * scale) >= LARGEST)
    doubles = vector.cast("array<double>")
    return F.when(~F.exists(doubles, outside), F.transform(doubles, lambda x: F.floor(x * scale).cast("int")))


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest codebook entry of every part, ties to the lower index.

    ``parts`` is (rows, parts, width), ``codebooks`` (parts, entries, width).  Each dimension has a
    dictionary of the whole numbers that occur in it and a table of their squared differences
    to all entries; a distance is the sum of the rows that the values' places in the
    dictionaries pick from the tables.
    """
    codes, errors = (np.empty(parts.shape[:2], np.int64) for _ in range(2))
    for p in range(parts.shape[1]):
        lookups = []
        for d in range(parts.shape[2]):
            words, places = np.unique(parts[:, p, d], return_inverse=True)
            lookups.append(((words[:, None] - codebooks[None, p, :, d]) ** 2, places))
        for start in range(0, len(parts), BLOCK):
            here = slice(start, start + BLOCK)
            distances = sum(table[places[here]] for table, places in lookups)
            codes[here, p] = distances.argmin(axis=1)
            errors[here, p] = distances.min(axis=1)
    return codes, errors


def in_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Equal consecutive parts of vectors of one length; zeros fill up a last part that is shorter."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = flat.reshape(len(vectors), len(flat) // len(vectors))
    width = max(1, -(-flat.shape[1] // parts))
    return np.pad(flat, ((0, 0), (0, parts * width - flat.shape[1]))).reshape(len(flat), parts, width)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without any stay."""
    count, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                parts = in_parts(batch.column(0), count)
                codes, _ = nearest_entries(parts, codebooks)
                counted = np.concatenate([parts, np.ones((*parts.shape[:2], 1), np.int64)], axis=2)
                np.add.at(totals, (np.arange(count), codes), counted)
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "n"])

    totals = np.zeros(count * entries * (width + 1), np.int64)
    found = vectors.select("vector").mapInArrow(sums, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals[found["place"].to_numpy()] = found["n"].to_numpy()
    totals = totals.reshape(count, entries, width + 1)
    used = totals[:, :, -1:]
    return np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), codebooks)


def learned_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (parts, entries, width) that start as the vectors of the smallest ids."""
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = in_parts(first, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)
    return codebooks


def vector_codes(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 scale: int = 256, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of vectors: ``id``, ``label``, ``code`` (an index per part), ``error``, ``label_error`` and ``codebooks_sha256``.

    Components become whole numbers, ``scale`` to the unit, so results are exact and do not depend
    on how rows are spread.  ``error`` is the squared distance between a vector and what its
    code stands for, ``label_error`` its sum over the label, null labels together.  Vectors that
    are null, hold null or non-finite components, or components too large for exact sums are left
    out; an empty vector has no distance to anything.  Vectors of each length have codebooks of
    their own; ids may repeat, and equal vectors get equal codes.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), scaled(F.col(vector), scale).alias("vector"))
    rows = stored(rows.filter(F.col("vector").isNotNull()), "whole-number-vectors")
    lengths = [r[0] for r in rows.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    learned = {n: learned_codebooks(rows.filter(F.size("vector") == n), parts, entries, rounds) for n in lengths}
    names = {n: hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest() for n, books in learned.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(sizes):
                same = batch.filter(pa.array(sizes == n))
                codes, errors = nearest_entries(in_parts(same.column(2), parts), learned[n])
                offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
                code = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([same.column(0), same.column(1), code, pa.array(errors.sum(axis=1)),
                                                  pa.array([names[n]] * len(same))],
                                                 ["id", "label", "code", "error", "codebooks_sha256"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = stored(rows.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long, "
                                           "codebooks_sha256 string"), "vector-codes")
    # A label may hold a large share of all vectors, so its sum is given to several keys.
    sums = (coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return (salted.join(sums, (salted["salt"] == sums["salt"]) & salted["label"].eqNullSafe(sums["of"]))
            .select("id", "label", "code", "error", "label_error", "codebooks_sha256"))
