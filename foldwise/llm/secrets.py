"""Secrets in documents, told apart by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.tables import stored, text_key

# kind, pattern, group that holds the secret, and the least length of that group.  The order is that of spans that start together.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("service", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35})", 0, 20),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]{20,}", 0, 40),
]
BASE_KINDS = ("assign", "access", "hex")


def matches(text: Column, pattern: str, group: int) -> Column:
    """Each match of ``pattern`` with the length of the text before it, since the match before."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(text.rlike(pattern), F.arrays_zip(
        F.slice(F.transform(gaps, F.length), 1, F.size(whole)).alias("gap"),
        F.transform(whole, F.length).alias("length"), value.alias("value")))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row per secret found: ``id``, ``text_id``, ``kind``, ``place`` (order of kinds), ``start``, ``end``,
    ``value_id`` and ``owner``.

    Positions count code points from 0; ``end`` is exclusive.  Matches are leftmost and do not
    overlap within a kind; those whose secret is too short are dropped after matching.
    Documents without text have no spans, and repeated rows count as one.
    """
    column = F.col(text)
    found = F.filter(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("place"), F.lit(least).alias("least"),
                 matches(column, pattern, group).alias("found"))
        for i, (kind, pattern, group, least) in enumerate(KINDS)]), lambda k: k["found"].isNotNull())
    hits = (docs.select(F.col(doc_id).alias("id"), text_key(column).alias("text_id"), F.col(owner).alias("owner"),
                        F.explode(found).alias("k"))
            .select("id", "text_id", "owner", "k.kind", "k.place", "k.least", F.posexplode("k.found").alias("i", "m"))
            .select("id", "text_id", "owner", "kind", "place", "least", "i", "m.gap", "m.length",
                    F.length("m.value").alias("value_length"), text_key(F.col("m.value")).alias("value_id"))
            .dropDuplicates(["id", "text_id", "kind", "i"]))
    so_far = Window.partitionBy("id", "text_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (hits.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
            .filter(F.col("value_length") >= F.col("least"))
            .select("id", "text_id", "kind", "place", (F.col("end") - F.col("length")).alias("start"), "end",
                    "value_id", "owner"))


def owned_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                  shared_by: int = 3) -> DataFrame:
    """Secret spans with corpus-wide ownership: ``repositories``, ``owners`` and ``live``.

    A value that ``shared_by`` or more owners hold is a copied example; one that fewer hold
    looks live.  Every document counts as a repository; documents without an owner share one.
    """
    spans = stored(secret_spans(docs, doc_id, text, owner), "secret-spans")
    per_owner = spans.select("value_id", "owner", "id").distinct().groupBy("value_id", "owner").agg(
        F.count(F.lit(1)).alias("repositories"))
    frequency = per_owner.groupBy("value_id").agg(F.sum("repositories").alias("repositories"),
                                                  F.count(F.lit(1)).alias("owners"))
    return spans.join(frequency, "value_id").withColumn("live", F.col("owners") < shared_by)


def secrets_by_document(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                        shared_by: int = 3) -> DataFrame:
    """One row per document: ``id``, ``spans`` (by start, then kind) and the counts ``n_live`` and ``n_copied``.

    Each span is a struct of ``start``, ``place``, ``end``, ``kind``, ``owners`` and ``live``.
    """
    owned = owned_secrets(docs, doc_id, text, owner, shared_by)
    lists = owned.groupBy("id", "text_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "end", "kind", "owners", "live"))).alias("spans"))
    rows = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_id"))
    spans = F.coalesce("spans", F.array().cast(lists.schema["spans"].dataType))
    return (rows.join(lists, rows["id"].eqNullSafe(lists["id"]) & (rows["text_id"] == lists["text_id"]), "left")
            .select(rows["id"], spans.alias("spans"))
            .withColumn("n_live", F.size(F.filter("spans", lambda s: s["live"])).cast("long"))
            .withColumn("n_copied", F.size(F.filter("spans", lambda s: ~s["live"])).cast("long")))
