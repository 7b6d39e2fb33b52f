"""Repeated lines of a corpus, exact or within one word of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import stored

STEP = 0x9E3779B97F4A7C15  # odd, so that steps can be undone modulo 2 ** 64
UNDO = pow(STEP, -1, 1 << 64)
# Thai to Myanmar, Khmer, kana and Han: scripts that put no spaces between words.
UNSPACED = "([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"


def words_of(line: Column) -> Column:
    """Words between spaces; each character of a script without spaces is a word of its own."""
    ascii_only = F.octet_length(line) == F.length(line)
    spaced = F.when(ascii_only, line).otherwise(F.regexp_replace(line, UNSPACED, " $1 "))
    return F.array_remove(F.split(spaced, " "), "")


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc`` (id and text identity), ``line`` number, ``line_id`` and ``content`` of every line that is not blank."""
    # Most lines start with a visible ASCII character, which a comparison tells faster than a pattern.
    visible = F.col("content").between("!", "~") | F.col("content").rlike(r"[^\s\p{Z}]")
    return (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content")).filter(visible)
            .withColumn("line_id", F.unhex(F.md5("content"))))


def half_keys(words: Column) -> Column:
    """Keys of which two lines within one word edit share at least one.

    One edit leaves the first or the last half of the longer line untouched, and the longer
    line has as many words as this one, or one more.
    """
    n = F.size(words)

    def both(half: Column) -> list[Column]:
        return [F.xxhash64(F.lit("first"), F.slice(words, 1, half)), F.xxhash64(F.lit("last"), F.slice(words, n - half + 1, half))]

    half = F.floor(n / 2).cast("int")
    return F.when(n % 2 == 0, F.array(*both(half))).otherwise(F.array(*both(half), *both(half + 1)))


def deletion_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line's deletion neighbourhood and their roles.

    Role 0: the line with one word blanked; lines that share such a key differ in that word
    at most.  Role 1: the line itself.  Role 2: the line without one word; it meets role 1 of
    the line that lacks the word.  All keys come from one pass of running sums.
    """
    n = len(words)
    with np.errstate(over="ignore"):
        steps = np.cumprod(np.full(n + 1, STEP, np.uint64)) * np.uint64(UNDO)
        values = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, n) * steps[:n]
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        after = before[n] - before[1:]
        blanked = (before[:n] + after) * np.uint64(3) + np.arange(n, dtype=np.uint64) * np.uint64(UNDO) + np.uint64(n)
        shorter = (before[:n] + after * np.uint64(UNDO)) * np.uint64(5) + np.uint64(n - 1)
        itself = before[n:] * np.uint64(5) + np.uint64(n)
    keys = np.concatenate([blanked, itself, shorter]).view(np.int64)
    return keys, np.repeat(np.array([0, 1, 2], np.int8), [n, 1, n])


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word lists are equal or one insertion, deletion or replacement apart."""
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    same = F.array_position(F.zip_with(longer, shorter, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    at = F.when(same == 0, F.size(longer)).otherwise(same)
    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    return ((F.size(longer) == F.size(shorter)) & (rest(longer, at + 1) == rest(shorter, at + 1))
            | (F.size(longer) == F.size(shorter) + 1) & (rest(longer, at + 1) == rest(shorter, at)))


def near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_id`` of every distinct line that has an earlier one within one word edit.

    ``lines`` has each distinct line once with ``first``, its earliest place, and ``halves``,
    null for a line that only exact copies repeat.
    Only lines that share half their words with another go into the deletion neighbourhood;
    no other line can be within one edit.
    """
    halves = lines.select("line_id", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    wanted = (halves.join(shared, "half", "left_semi").select("first").distinct()
              .groupBy("first.doc").agg(F.collect_list("first.line").alias("wanted")))
    found = stored(docs.join(wanted, "doc")
                   .select("doc", F.split("text", "\n").alias("all"), F.explode("wanted").alias("line"))
                   .select(F.struct("doc", "line").alias("first"), words_of(F.get("all", F.col("line"))).alias("words")),
                   "candidate-lines")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(batch.column(1)):
                keys, roles = deletion_keys([w.encode("utf-8", "surrogatepass") for w in words.as_py()])
                place = pa.repeat(batch.column(0)[i], len(keys))
                yield pa.RecordBatch.from_arrays([place, pa.array(keys), pa.array(roles)], ["first", "key", "role"])

    variants = stored(found.mapInArrow(neighbours, f"first {found.schema['first'].dataType.simpleString()}, "
                                                   "key long, role tinyint"), "line-variants")
    earliest = variants.groupBy("key").agg(*[F.min(F.when(F.col("role") == r, F.col("first"))).alias(f"earliest_{r}")
                                             for r in (0, 1, 2)], F.count(F.lit(1)).alias("n")).filter("n > 1")
    other = F.when(F.col("role") == 0, F.col("earliest_0")).when(F.col("role") == 1, F.col("earliest_2")).otherwise(
        F.col("earliest_1"))
    pairs = (variants.join(earliest, "key").withColumn("other", other).filter(F.col("other") < F.col("first"))
             .select("first", "other").distinct())
    checked = (pairs.join(found, "first")
               .join(found.select(F.col("first").alias("other"), F.col("words").alias("other_words")), "other")
               .filter(within_one_word(F.col("words"), F.col("other_words"))).select("first").distinct())
    return lines.join(checked, "first", "left_semi").select("line_id")


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, plus ``removed_lines``, their number.

    A line repeats another if it is equal to it or, from ``min_words`` words on in both, if their
    words are equal or one insertion, deletion or replacement apart; in shorter lines one word
    makes too much of a difference.  Earliest means smallest id, then line number.  A line goes
    if any earlier line is that near, whether or not that one stays.  Blank lines and null texts
    stay.  Rows equal in id and text count as one document and change alike.
    """
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version")).alias("doc")
    texts = docs.select(doc, F.col(text).alias("text"))
    halves = F.when(F.size("words") >= min_words, half_keys(F.col("words")))
    lines = stored(lines_of(texts).withColumn("words", words_of(F.col("content")))
                   .select("line_id", F.struct("doc", "line").alias("first"), halves.alias("halves"))
                   .groupBy("line_id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n"),
                                           F.any_value("halves").alias("halves")), "distinct-lines")
    near = stored(near_lines(texts, lines), "near-lines").withColumn("near", F.lit(True))
    repeated = (lines.join(near, "line_id", "left").filter("n > 1 OR near")
                .select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")))
    removed = (lines_of(texts).select("doc", "line", "line_id").join(repeated, "line_id")
               .filter(F.col("near") | (F.struct("doc", "line") != F.col("first")))
               .groupBy("doc").agg(F.collect_set("line").alias("removed")))
    all_lines = F.split(F.col("row")[text], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed"))
    new_text = F.when(F.col("removed").isNull(), F.col("row")[text]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    columns = [new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return (docs.select(doc, F.struct("*").alias("row")).join(removed, "doc", "left")
            .select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines")))
