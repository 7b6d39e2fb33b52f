"""Jobs that build the modelling table, its fold roles, features and trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import dataset, features, trials
from foldwise.session import work_path
from foldwise.sources.logs import read_log
from foldwise.sources.results import write_table
from foldwise.sources.tables import read_table

EXAMPLE_SEED = 834936
TRIAL_SEED = 20260105


def examples(spark: SparkSession, base_dir: str, seed: int = EXAMPLE_SEED) -> DataFrame:
    """Build the modelling table from the raw export and store it."""
    table = dataset.prepare_examples(read_table(spark, base_dir, "subscribers"), seed=seed)
    path = write_table(table, work_path(spark, "examples"))
    return spark.read.parquet(path)


def prepare_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir)


def expand_fold_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.expand_fold_roles(examples(spark, base_dir))


def max_abs_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.max_abs_scale(examples(spark, base_dir))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.one_hot(examples(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.assemble_features(examples(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str, scale_pos_weight: float = 3.0) -> DataFrame:
    return features.class_weights(examples(spark, base_dir), scale_pos_weight)


def search_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared spaces, with each row's declaration order."""
    return (spark.read.parquet(f"{base_dir.rstrip('/')}/search_space.parquet")
            .withColumn("_decl", F.col("_metadata.row_index")))


def space(spark: SparkSession, base_dir: str, name: str) -> list[dict]:
    return trials.space_definition(search_space(spark, base_dir), name)


def sample_trials(spark: SparkSession, base_dir: str, space_name: str = "broad", n: int = 1000,
                  first_id: int = 0, seed: int = TRIAL_SEED) -> DataFrame:
    return trials.sample_trials(spark, space(spark, base_dir, space_name), n, first_id, seed)


def log_uniform(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = TRIAL_SEED) -> DataFrame:
    declared = search_space(spark, base_dir).where(F.col("kind") == "loguniform").orderBy("_decl")
    params = [r.asDict() for r in declared.collect()]
    return trials.log_uniform_draws(spark, params, n, seed)


def resolve_conditionals(spark: SparkSession, base_dir: str, space_name: str = "focused", n: int = 1000,
                         seed: int = TRIAL_SEED) -> DataFrame:
    drawn = sample_trials(spark, base_dir, space_name, n, 0, seed)
    return trials.resolve_conditionals(drawn)


def replicate_seeds(spark: SparkSession, base_dir: str, space_name: str = "focused", n: int = 1000,
                    seed: int = TRIAL_SEED) -> DataFrame:
    return trials.replicate_seeds(sample_trials(spark, base_dir, space_name, n, 0, seed))


def anchor_record(spark: SparkSession, base_dir: str, name: str = "replay-anchor", lists: bool = False) -> dict:
    """Parameters of the record a sweep starts from, the first of launch ``name``: scalars, or ``lists``.

    Fails unless exactly one record is selected.
    """
    log = read_log(spark, f"{base_dir.rstrip('/')}/run_log.parquet")
    base = log.where(F.col("name") == name).orderBy("row_pos").limit(1)
    rows = base.collect()
    if len(rows) != 1:
        raise ValueError(f"a sweep needs exactly one base record, found {len(rows)}")
    record = rows[0].asDict()
    return {k: v for k, v in record.items() if k.startswith("param_") and isinstance(v, list) == lists}


def coordinate_trial_table(spark: SparkSession, base_dir: str, n: int = 5, seed: int = TRIAL_SEED,
                           space_name: str = "focused") -> DataFrame:
    """Every sweep trial with its full parameter set."""
    return trials.coordinate_trials(spark, anchor_record(spark, base_dir), space(spark, base_dir, space_name), n, seed)


def coordinate_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every sweep trial with its full parameter set, lists included, and list what each one redraws."""
    full = coordinate_trial_table(spark, base_dir)
    lists = anchor_record(spark, base_dir, lists=True)
    full = full.withColumns({c: F.lit(v) for c, v in lists.items()})
    path = write_table(full, work_path(spark, "coordinate-trials"))
    return spark.read.parquet(path).select("experiment_id", "coordinate", "value", "new_seed", "is_unbalance")
