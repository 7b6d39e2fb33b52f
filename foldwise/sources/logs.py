"""Experiment logs: one wide record per run, read with its position in the log.

A record's position (``row_pos``) is its 0-based row in the log.  For a log
stored as one file that is the row in the file; a log of several files is
ordered by file name, then row.  Parquet exposes the row index of every row
(``_metadata.row_index``), so positions cost no extra pass.  JSON lines get
them from the file, split offset and order within the split.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import POSITION_COLUMN

# Parameter classes decide the type of a parameter column read from JSON, where
# an all-null column is inferred as text and an all-integer double as a long.
_DOUBLE_PARAMS = (
    "param_learning_rate", "param_min_sum_hessian_in_leaf", "param_bagging_fraction",
    "param_feature_fraction", "param_max_delta_step", "param_lambda_l1", "param_lambda_l2",
    "param_min_gain_to_split", "param_cat_l2", "param_cat_smooth", "param_scale_pos_weight",
    "param_clf__c", "param_clf__class_weight", "param_clf__tol",
)
_LONG_PARAMS = (
    "param_seed", "param_num_leaves", "param_max_depth", "param_min_data_in_leaf",
    "param_bagging_freq", "param_min_data_per_group", "param_max_cat_threshold",
    "param_max_cat_to_onehot", "param_max_bin", "param_min_data_in_bin",
    "param_bin_construct_sample_cnt", "param_clf__random_state", "param_clf__max_iter",
    "param_num_threads", "param_verbose", "experiment_id",
)
_BOOL_PARAMS = ("param_is_unbalance", "param_boost_from_average", "param_clf__fit_intercept", "success")


def conform_log_types(df: DataFrame) -> DataFrame:
    """Cast known parameter columns to their class's type (lenient casts)."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in _DOUBLE_PARAMS and not isinstance(f.dataType, T.DoubleType):
            exprs.append(c.try_cast("double").alias(f.name))
        elif f.name in _LONG_PARAMS and not isinstance(f.dataType, T.LongType):
            exprs.append(c.try_cast("long").alias(f.name))
        elif f.name in _BOOL_PARAMS and not isinstance(f.dataType, T.BooleanType):
            exprs.append(c.try_cast("boolean").alias(f.name))
        elif f.name == "timestamp" and not isinstance(f.dataType, T.TimestampNTZType):
            exprs.append(c.try_cast("timestamp_ntz").alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def located(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Add each row's file and its index there or, in JSON, the split it was read from.

    Must be applied directly on a file scan, which may be a stream.
    """
    place = (F.col("_metadata.row_index").alias("_row") if fmt == "parquet"
             else F.col("_metadata.file_block_start").alias("_block"))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), place)


def with_row_pos(scanned: DataFrame) -> DataFrame:
    """Turn the places of ``located`` rows into ``row_pos``: files count in the order of their paths."""
    cols = [c for c in scanned.columns if c not in ("_file", "_row", "_block")]
    if "_row" in scanned.columns:
        per_file = scanned.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    else:
        # Rows of one split are contiguous inside a task, so the id minus the
        # split's smallest id is the row's index within the split.
        scanned = scanned.withColumn("_mid", F.monotonically_increasing_id())
        blocks = (scanned.groupBy("_file", "_block")
                  .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
        wb = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("_block_off", F.coalesce(F.sum("_n").over(wb), F.lit(0)))
        scanned = (scanned.join(blocks.select("_file", "_block", "_first", "_block_off"), ["_file", "_block"])
                   .withColumn("_row", F.col("_block_off") + F.col("_mid") - F.col("_first")))
        per_file = blocks.groupBy("_file").agg(F.sum("_n").alias("_n"))
    # One row per file: tiny next to the data, so a broadcast is bounded.
    wf = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_off", F.coalesce(F.sum("_n").over(wf), F.lit(0))).select("_file", "_off")
    return (scanned.join(F.broadcast(offsets), "_file")
            .select(*[F.col(f"`{c}`") for c in cols], (F.col("_off") + F.col("_row")).cast("long").alias(POSITION_COLUMN)))


def read_log(spark: SparkSession, path: str, fmt: str = "parquet",
             schema: T.StructType | None = None) -> DataFrame:
    """Read an experiment log with a ``row_pos`` column.

    JSON logs allow ``NaN`` literals, keep ``success`` nullable and have their
    parameter columns cast by class.  A single Parquet file needs no offsets,
    so its positions come straight from the scan; a table may also be a folder of files.
    """
    if fmt == "parquet":
        reader = spark.read if path.endswith(".parquet") else spark.read.option("recursiveFileLookup", True)
        df = reader.parquet(path) if schema is None else reader.schema(schema).parquet(path)
        if POSITION_COLUMN in df.columns:
            return df
        if path.endswith(".parquet") and len(df.inputFiles()) <= 1:
            cols = df.columns
            return df.select(*[F.col(f"`{c}`") for c in cols],
                             F.col("_metadata.row_index").cast("long").alias(POSITION_COLUMN))
        return with_row_pos(located(df))
    reader = spark.read.option("allowNonNumericNumbers", True).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if POSITION_COLUMN in df.columns:
        return conform_log_types(df)
    return conform_log_types(with_row_pos(located(df, "json")))


def append_log(records: DataFrame, path: str, fmt: str = "json",
               stamp: dt.datetime | None = None) -> str:
    """Append records to a log, stamping them with the local time of writing.

    Each call writes one new batch folder inside the log folder and never
    touches earlier batches, so an append is one committed Spark job and a
    failed one leaves no partial batch behind.  Batch folders are named by
    stamp, so a log read in file-name order lists batches in append order.
    The stamp is one value per batch, taken when the write starts, without a
    zone.  JSON output keeps null fields (``ignoreNullFields`` off) so a
    reader sees every key of every record.  Returns the batch folder.
    """
    stamp = stamp or dt.datetime.now()
    # The wall-clock text is cast, so the session time zone cannot shift it.
    stamped = records.withColumn("timestamp", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))
    ordered = [c for c in records.columns if c not in ("timestamp", POSITION_COLUMN)]
    stamped = stamped.select(*[F.col(f"`{c}`") for c in ordered[:2]], "timestamp",
                             *[F.col(f"`{c}`") for c in ordered[2:]])
    batch = f"{path.rstrip('/')}/batch-{stamp:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    writer = stamped.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", False).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(batch)
    else:
        writer.parquet(batch)
    return batch
