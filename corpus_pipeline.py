"""Training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before it kept and returns a DataFrame, which is
stored before the next one starts; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.jobs import piece_model, with_pieces
from foldwise.llm.lines import without_repeated_lines
from foldwise.llm.mixing import mixed
from foldwise.llm.simhash import near_copies
from foldwise.llm.tables import stored
from foldwise.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    toxic = toxicity(docs, model).filter("score >= 0.5").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; a document of nothing but repeats goes."""
    lines = without_repeated_lines(docs)
    left = lines.filter((F.col("removed_lines") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    copies = near_copies(docs, words_per_shingle=4, radius=4).filter("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in random order, repeated or left out until a source weighs the square root of its size."""
    return mixed(docs, balance=0.5)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text."""
    return with_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_first_of_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
