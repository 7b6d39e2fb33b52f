"""Even shards of a corpus whose copies must stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.tables import stored


def place(groups: list[tuple[int, object]], shards: int) -> list[tuple[object, int]]:
    """Longest-processing-time scheduling: the next largest group goes to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, key in sorted(groups, key=lambda g: (-g[0], str(g[1]))):
        load, shard = heapq.heappop(loads)
        placed.append((key, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int, blocks_per_shard: int = 4096) -> DataFrame:
    """Adds ``shard``: shards of nearly equal total ``size`` that never split a ``group``.

    The scheduler needs a bounded list, however many groups there are.  Groups larger than
    one part in ``shards * blocks_per_shard`` of the whole are placed one by one (there can be
    no more than that many); smaller ones are first gathered by hash into that many blocks,
    each placed as one.  A group larger than a fair shard makes its shard that much larger.
    Rows with a null group form one group; an empty table stays empty.
    """
    spark, blocks = rows.sparkSession, shards * blocks_per_shard
    key = F.coalesce(F.col(group), F.lit(b""))
    sizes = stored(rows.groupBy(key.alias("key")).agg(F.sum(size).alias("size")), "group-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0

    def block_of(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    large = F.col("size") * blocks > total
    one_by_one = [(r.size, bytes(r.key)) for r in sizes.filter(large).collect()]
    gathered = [(r.size, r.block) for r in
                sizes.filter(~large).groupBy(block_of(F.col("key")).alias("block")).agg(F.sum("size").alias("size"))
                .collect()]
    placed = place(one_by_one + gathered, shards)
    by_key = spark.createDataFrame([(k, s) for k, s in placed if isinstance(k, bytes)], "_key binary, _own int")
    by_block = spark.createDataFrame([(k, s) for k, s in placed if isinstance(k, int)], "_block int, _shared int")
    return (rows.join(F.broadcast(by_key), key == F.col("_key"), "left")
            .join(F.broadcast(by_block), block_of(key) == F.col("_block"), "left")
            .withColumn("shard", F.coalesce("_own", "_shared"))
            .drop("_key", "_own", "_block", "_shared"))


def numbered(rows: DataFrame, shard: str, member: str, parts: int = 1024) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... without gaps within each ``shard``.

    Rows are counted and numbered in ``parts`` hashed parts of a shard, so no task sorts a
    whole shard.  Equal members take neighbouring slots.
    """
    part = F.pmod(F.xxhash64(F.lit("slot"), member), F.lit(parts)).cast("int")
    rows = rows.withColumn("_part", part)
    counts = rows.groupBy(F.col(shard).alias("_shard"), F.col("_part").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("_shard").orderBy("_p")) - F.col("_n"))
    inside = rows.withColumn("_inside", F.row_number().over(Window.partitionBy(shard, "_part").orderBy(member)) - 1)
    return (inside.join(F.broadcast(before), (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_p")))
            .withColumn("slot", F.col("_before") + F.col("_inside"))
            .drop("_shard", "_p", "_n", "_part", "_before", "_inside"))
