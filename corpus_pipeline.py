"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before it kept, and the folder
with the other tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.llm import decontamination, jaccard_join, length_buckets, personal_data, toxicity
from hypemeter.plans.scratch import stored
from hypemeter.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key() -> Column:
    """A number that only equal rows share; ids may be missing or repeated."""
    return F.xxhash64(*COLUMNS, *(F.col(c).isNull() for c in COLUMNS))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity machine, trained on all labels, scores below one half.

    Null and empty texts stay.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels)
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least doc_id, of each group connected by 80 percent common
    5-word shingles.  Documents without words stay; of wholly equal rows, one stays."""
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    groups = jaccard_join.similar_documents(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = (
        members.join(keyed.select("key", "doc_id").distinct(), "key")
        .groupBy("component_id")
        .agg(first.alias("first"))
        .select("first.key")
    )
    return keyed.dropDuplicates(["key"]).join(kept, "key", "left_semi").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark text."""
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    leaks = decontamination.benchmark_leaks(
        keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark")
    )
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets and n_chars counted anew."""
    found = personal_data.find_personal_data(docs, personal_data.fit_candidates(docs))
    clean = found.select("doc_id", personal_data.redacted(F.col("text")).alias("text"), "lang", "source")
    return clean.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their number of tokens and their place in padded training batches."""
    counted = stored(length_buckets.count_tokens(docs.select("doc_id", "text")).select("doc_id", "n_tokens"), "token-counts")
    return length_buckets.pack_batches(counted)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
