"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tables import stored


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends on nothing but the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0 ** -53)


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution for 0, 1, 2, ... events, until the rest is below 1e-15.

    Terms are built from logarithms, so large rates neither underflow nor overflow.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_term"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("total"),
                        F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0)))


def mixed(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", weights: dict[str, float] | None = None,
          balance: float = 0.5, rows_out: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    A source's repetition rate is its share of the wanted rows over the rows it has.  Each
    document is written as often as a Poisson draw with that mean says; the draw depends on
    seed and id only, so a rerun or a lost task repeats it exactly.

    ``weights`` maps sources to weights, and sources it lacks get none.  Without it, a source
    weighs its row count to the power ``balance``: 1 leaves shares as they are, 0 makes them
    equal.  ``rows_out`` is the expected number of rows over the number of rows now.
    Documents without a source form a source of their own.  Columns stay as they are, and
    rows with equal ids are repeated alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("id"))
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(float(balance)))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(table[F.col("source")].cast("double"), F.lit(0.0)) if weights else F.lit(0.0)
    counts = stored(counts.withColumn("weight", weight), "source-counts")
    sums = counts.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights")).first()
    wanted = (sums["rows"] or 0) * rows_out / (sums["weights"] or 1.0)
    rates = stored(counts.select(F.col("source").alias("rate_source"),
                                 poisson_steps(F.col("weight") * wanted / F.col("n")).alias("steps")), "source-rates")
    draw = uniform(seed, "id")
    return (rows.join(rates, F.col("source").eqNullSafe(F.col("rate_source")))
            .withColumn("times", F.size(F.filter("steps", lambda step: step <= draw)))
            .withColumn("copy", F.explode(F.expr("CASE WHEN times > 0 THEN sequence(1, times) END")))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("row.*"))
