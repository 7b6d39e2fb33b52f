"""SimHash fingerprints and near copies by Burkhard-Keller trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import components, in_tiles, stored


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text as a signed number: a bit is set if more than half the shingle hashes set it.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [islice(words, i, None) for i in range(min(words_per_shingle, len(words)))]
    shingles, digest = map(b" ".join, zip(*runs)), xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter((digest(s, 42) for s in islice(shingles, 1 << 16)), np.uint64)):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int) -> DataFrame:
    """``id`` and ``print`` of every document."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def tree_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all ``prints`` within ``radius`` bits of each other, by position.

    Every node of the tree keeps its children by their distance to it.  All prints search the
    tree at once: at a node they measure their distance to it and follow only the edges that
    differ from that distance by ``radius`` at most.  Links inside what is already connected
    are left out.
    """
    everyone = np.arange(len(prints))
    group, links, visits = everyone.copy(), [], [(everyone, everyone)]
    while visits:
        members, seekers = visits.pop()
        root, children = members[0], members[1:]
        distance = np.bitwise_count(prints[seekers] ^ prints[root]).astype(np.int16)
        near = np.unique(group[seekers[distance <= radius]])
        if len(near) > 1:
            links.extend((int(root), int(other)) for other in near[near != group[root]])
            group[np.isin(group, near)] = group[root]
        if len(children):
            edges = np.bitwise_count(prints[children] ^ prints[root]).astype(np.int16)
            for edge in np.unique(edges):
                visits.append((children[edges == edge], seekers[abs(distance - edge) <= radius]))
    return links


def near_prints(prints: DataFrame, radius: int, tree_size: int = 4096) -> DataFrame:
    """Links between distinct ``print`` values (with a long ``id``) that differ in ``radius`` bits or fewer.

    64 bits are cut into ``radius + 2`` blocks, of which two such prints share at least two.
    Prints that share two blocks form a shard with a tree of its own; a crowded shard is cut
    into several trees that every one of its prints visits.  Links that join nothing new
    within a tree are left out, so the result connects what is linked without listing all pairs.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("id", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                           .alias("blocks", "value"))
    trees = (in_tiles(shards, ["blocks", "value"], "print", tree_size)
             .groupBy("blocks", "value", "tile_a", "tile_b")
             .agg(F.collect_list("print").alias("prints"), F.collect_list("id").alias("ids"))
             .filter(F.size("ids") > 1).select("prints", "ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for prints, ids in zip(batch.column(0), batch.column(1)):
                ids = ids.values.to_numpy()
                for i, j in tree_links(prints.values.to_numpy().view(np.uint64), radius):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return trees.mapInArrow(search, "a long, b long").distinct()


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                radius: int = 4) -> DataFrame:
    """One row per document: ``id``, ``print`` and ``component``, the smallest id among its near copies.

    Documents are linked when their fingerprints differ in ``radius`` bits or fewer, and
    links chain.  Texts without words share fingerprint 0 and are linked with each other.
    Documents need long ids; without an id they take part as copies of what they equal.
    """
    rows = stored(fingerprints(docs, doc_id, text, words_per_shingle), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    joined = components(near_prints(distinct.filter("id IS NOT NULL"), radius)).withColumnRenamed("id", "first")
    classes = (distinct.withColumnRenamed("id", "first").join(joined, "first", "left")
               .select("print", F.coalesce("component", "first").alias("component")))
    return rows.join(classes, "print").select("id", "print", "component")
