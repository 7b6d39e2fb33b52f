"""Intermediate tables in shared storage, connected components, and splitting of crowded groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the checkpoint folder and read it back.

    Cuts the lineage in storage that every executor can read, so a lost executor costs
    one task and not the whole history, and gives the optimizer the table's true size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """16-byte identity of a text; null and empty texts have none of their own and share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def in_tiles(df: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Groups of rows in which every pair of rows with equal ``keys`` meets at least once.

    A group of up to ``size`` rows stays whole.  A larger one is cut into parts by a hash
    of ``member``, and each row goes once to every pair of parts that holds its own, so no
    group outgrows a task however crowded a key is.  Adds ``tile_a`` and ``tile_b``, which
    together with ``keys`` name the group, and ``tile_own``, the row's own part.
    """
    crowded = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("tile_n")).filter(F.col("tile_n") > size)
               .select(*keys, F.ceil(F.col("tile_n") / size).cast("int").alias("tile_parts")))
    parts = F.coalesce("tile_parts", F.lit(1))
    return (df.join(crowded, keys, "left")
            .withColumn("tile_own", F.pmod(F.xxhash64(F.lit("tile"), member), parts).cast("int"))
            .withColumn("tile_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile_a", F.least("tile_own", "tile_other"))
            .withColumn("tile_b", F.greatest("tile_own", "tile_other"))
            .drop("tile_parts", "tile_other"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (long columns ``a``, ``b``): ``id``, ``component``.

    ``component`` is the smallest id reachable.  Each round every node joins the neighbour
    of lowest hashed priority and the joined nodes become one, which shrinks the graph by a
    constant factor whatever the ids look like; the rounds' maps are then chained from the
    last and smallest to the first.  Links of a node to itself count for nothing.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    maps: list[DataFrame] = []
    while not edges.isEmpty():
        def rank(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(maps)), node).alias("p"), F.col(node).alias("id"))
        ends = edges.select(F.col("a").alias("id"), rank("b").alias("near")).union(
            edges.select(F.col("b").alias("id"), rank("a").alias("near")))
        best = ends.groupBy("id").agg(F.min("near").alias("near"))
        joined = stored(best.select("id", F.least("near", rank("id"))["id"].alias("next")), "joined")
        maps.append(joined)
        left = joined.select(F.col("id").alias("a"), F.col("next").alias("next_a"))
        right = joined.select(F.col("id").alias("b"), F.col("next").alias("next_b"))
        edges = stored(edges.join(left, "a").join(right, "b")
                       .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
                       .filter("a <> b").distinct(), "links")
    if not maps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    chained = maps[-1]
    for earlier in reversed(maps[:-1]):
        later = chained.select(F.col("id").alias("next"), F.col("next").alias("last"))
        chained = earlier.join(later, "next", "left").select("id", F.coalesce("last", "next").alias("next"))
    chained = stored(chained, "chained")
    smallest = chained.groupBy("next").agg(F.min("id").alias("component"))
    return chained.join(smallest, "next").select("id", "component")
