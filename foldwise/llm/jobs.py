"""Jobs over a folder with the tables ``documents``, ``embeddings`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.byte_pieces import byte_encoded
from foldwise.llm.divergence import divergence
from foldwise.llm.lines import without_repeated_lines
from foldwise.llm.mixing import mixed
from foldwise.llm.near_vectors import near_vectors
from foldwise.llm.nearest import nearest_vectors
from foldwise.llm.pieces import encoded
from foldwise.llm.pseudonyms import pseudonymized
from foldwise.llm.secrets import BASE_KINDS, secrets_by_document
from foldwise.llm.sharding import balanced_shards, numbered
from foldwise.llm.simhash import near_copies
from foldwise.llm.tables import stored, text_key
from foldwise.llm.toxicity import fit_toxicity, toxicity
from foldwise.llm.vector_codes import vector_codes


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_ranks() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Shards of nearly equal bytes that keep equal texts together; null and empty texts count as equal."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        text_key(text).alias("text_id")), "document-sizes")
    return (numbered(balanced_shards(rows, "text_id", "size", shards), "shard", "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more, as classes; the smallest id of each is kept."""
    found = near_vectors(table(spark, base_dir, "embeddings"), least=0.93)
    return found.select(F.col("id").alias("vec_id"), F.col("n_links").cast("long").alias("n_links"),
                        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def link_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles and the classes that 4 differing bits or fewer link."""
    found = near_copies(table(spark, base_dir, "documents"), words_per_shingle=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def pseudonymize_documents(spark: SparkSession, base_dir: str, key: bytes = b"documents") -> DataFrame:
    """Whole texts with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    return pseudonymized(table(spark, base_dir, "documents"), key).withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id; the classifier never sees its label."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that learnt from the labels not held out."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth embedding."""
    vectors = table(spark, base_dir, "embeddings")
    found = nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, where they are, and how many look live or copied."""
    found = secrets_by_document(table(spark, base_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), "n_live", "n_copied")


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every whole text, and whether they decode to it."""
    return with_pieces(table(spark, base_dir, "documents"), piece_model())


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``pieces``, their number and the text's checksum after decoding them."""
    return encoded(docs, model_file, read_back=True).select(
        F.col("id").alias("doc_id"), "pieces", F.size("pieces").alias("n_pieces"), F.crc32("text").alias("decoded_crc32"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated or left out until a source weighs the square root of its size, in random order."""
    return mixed(table(spark, base_dir, "documents"), balance=0.5)


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of the corpus up to one word."""
    return without_repeated_lines(table(spark, base_dir, "documents"))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings as 16 code bytes, with the squared distance that the codes leave, per vector and label."""
    def two_digits(code: Column) -> Column:
        return F.lower(F.lpad(F.hex(code), 2, "0"))
    return vector_codes(table(spark, base_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), F.array_join(F.transform("code", two_digits), "").alias("code"), "error", "label_error",
        "codebooks_sha256")


def encode_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every whole text and the bytes they decode to, as digests."""
    read_back = byte_encoded(table(spark, base_dir, "documents"), byte_ranks(), read_back=True)
    return read_back.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the 50 terms that set each source off most."""
    return divergence(table(spark, base_dir, "documents"), top=50)
