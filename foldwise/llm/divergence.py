"""How the word use of sources differs within each language, in exact whole numbers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.tables import stored

WIDE = 512        # sources compared with all others by one group of rows
HELD = 1 << 19    # distinct terms that a task counts before it passes the counts on
# Bytes of terms: A-Z become a-z, other ASCII signs separate terms, everything beyond ASCII belongs to them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that have it, in partial sums.

    Each group also has a row with the empty term, so that groups without terms are known.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [docs[t] for t in n]]
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]], names)
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.encode().translate(TERM_BYTES).split()
                n, docs = counts[lang, source]
                n.update(terms)
                docs.update(set(terms))
                n[b""] = docs[b""] = 0
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield from passed_on()
        yield from passed_on()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, terms: Column, unit: int = 1_000_000_000, prior: int = 5) -> Column:
    """``1 + floor(unit * (count + prior) / (total + prior * terms))``, exact beyond what a long can hold."""
    above = (count + prior).cast("decimal(20,0)") * F.lit(unit).cast("decimal(10,0)")
    below = (total + F.lit(prior) * terms).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Terms that fewer than ``k`` others of their group and partition dominate.

    A term dominates another of its group if it is at least as frequent there, at most as frequent in
    the language, and earlier in UTF-8.  Whatever the totals are, the dominated term then ranks
    behind it, so the ``k`` first of a group are in the skybands.  Rows come in that
    order, hence only earlier ones can dominate, and those that are kept are enough to count.
    """
    ordered = terms.sortWithinPartitions("lang", "source", "term")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own, common = None, np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            n, lang_n = (batch.column(i).to_numpy() for i in (3, 4))
            starts = [i for i in range(len(n)) if not i or (langs[i], sources[i]) != (langs[i - 1], sources[i - 1])]
            kept = []
            for start, end in zip(starts, [*starts[1:], len(n)]):
                if (langs[start], sources[start]) != group:
                    group, own, common = (langs[start], sources[start]), np.empty(0, np.int64), np.empty(0, np.int64)
                for at in range(start, end, 1024):
                    part = slice(at, min(at + 1024, end))
                    x, y = n[part], lang_n[part]
                    before = ((own >= x[:, None]) & (common <= y[:, None])).sum(axis=1)
                    left = np.flatnonzero(before < k)
                    x, y = x[left], y[left]
                    among = np.tril((x >= x[:, None]) & (y <= y[:, None]), -1)
                    few = before[left] + among.sum(axis=1) < k
                    own, common = np.concatenate([own, x[few]]), np.concatenate([common, y[few]])
                    kept.append(at + left[few])
            if kept:
                yield batch.take(pa.array(np.concatenate(kept)))

    return ordered.mapInArrow(run, terms.schema)


def distances(terms: DataFrame) -> DataFrame:
    """Sums over all terms of the absolute differences between the shares of every two sources of a language.

    A row of ``terms`` is a term with its ``lang``, the ``places`` and ``shares`` of the sources that use it and
    the shares of sources that don't (``unused``, one for each source of the language).  It compares
    the sources from place ``first`` on with all others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None

        def found() -> Iterator[pa.RecordBatch]:
            a, b = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array([key[0]] * total.size), pa.array((a + key[1]).ravel()),
                                              pa.array(b.ravel()), pa.array(total.ravel())], ["lang", "a", "b", "value"])

        for batch in batches:
            langs, firsts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(langs)) if not i or (langs[i], firsts[i]) != (langs[i - 1], firsts[i - 1])]
            for start, end in zip(starts, [*starts[1:], len(langs)]):
                unused, places, used = (batch.column(i)[start:end] for i in (2, 3, 4))
                shares = unused.flatten().to_numpy().reshape(end - start, -1).copy()
                row = np.repeat(np.arange(end - start), places.value_lengths().to_numpy())
                shares[row, places.flatten().to_numpy()] = used.flatten().to_numpy()
                if key != (langs[start], firsts[start]):
                    if key:
                        yield from found()
                    key = langs[start], firsts[start]
                    total = np.zeros((min(WIDE, shares.shape[1] - key[1]), shares.shape[1]), np.int64)
                for i in range(len(total)):
                    total[i] += np.abs(shares - shares[:, key[1] + i, None]).sum(axis=0)
        if key:
            yield from found()

    return (terms.sortWithinPartitions("lang", "first").select("lang", "first", "unused", "places", "shares")
            .mapInArrow(run, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, top: int = 50, least_docs: int = 30) -> DataFrame:
    """Distances between sources and the terms that set a source off, per language.

    Needs columns ``lang``, ``source`` and ``text``; null counts as empty.  Terms that fewer than ``least_docs``
    documents of a language have are left out.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: in part ``pair`` every other source of the language with the summed difference of all
    terms' shares, in part ``term`` the ``top`` terms whose share exceeds the language's most.
    Shares are smoothed parts of a billion.  A language without terms has distances of 0, and an
    empty table has no rows.
    """
    counts = stored(term_counts(docs).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    of_lang = (counts.filter("term <> ''").groupBy("lang", "term")
               .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs"))
    kept = stored(counts.drop("docs").join(of_lang, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "terms")

    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumn("place", place), "sources")

    own, common = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (skyband(kept, top).join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (own - common).alias("value"))
             .filter("value > 0").withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top))

    unused = share(F.lit(0), F.col("total"), F.col("terms"))
    sources = groups.filter("terms > 0").groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", unused.alias("share")))), lambda s: s["share"]).alias("unused"))
    used = (kept.join(groups, ["lang", "source"]).groupBy("lang", "term")
            .agg(F.collect_list(F.struct("place", own.alias("share"))).alias("used")))
    rows = used.join(sources, "lang").select(
        "lang", "unused", F.col("used.place").alias("places"), F.col("used.share").alias("shares"),
        F.explode(F.sequence(F.lit(0), F.size("unused") - 1, F.lit(WIDE))).alias("first"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = (groups.select("lang", "source", F.col("place").alias("a")).join(others, "lang").filter("a <> b")
             .join(distances(rows), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(first)))
    return pairs.unionByName(terms)
