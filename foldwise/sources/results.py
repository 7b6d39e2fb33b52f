"""Stored result tables: written once, read back many at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_parts(df: DataFrame, path: str, part_column: str = "part") -> str:
    """Write mergeable partial results, one folder per part.

    Dynamic partition overwrite replaces only the parts present in ``df``, so a
    re-run of one part never touches the others.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_column).parquet(path))
    return path


def read_results(spark: SparkSession, sources: Mapping[str, str] | Sequence[str],
                 predicate: str | None = None, tag: str = "file") -> DataFrame:
    """Read many stored results, tag each row with its source, then filter.

    Sources with different columns are stacked by name, missing columns as
    nulls.  ``predicate`` is a Spark SQL expression over the result columns;
    it reaches the Parquet scans as a pushed filter.  A path is tagged with its
    last part, or whole if another path ends alike.
    """
    if isinstance(sources, Mapping):
        named = list(sources.items())
    else:
        named = [(p.rstrip("/").rsplit("/", 1)[-1], p) for p in sources]
        names = [name for name, _ in named]
        named = [(name if names.count(name) == 1 else p, p) for name, p in named]
    out = None
    for name, path in named:
        df = spark.read.parquet(path).withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources given")
    return out.where(predicate) if predicate else out
