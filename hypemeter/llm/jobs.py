"""One function per training-data report: (spark, folder) -> DataFrame.

The folder holds the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypemeter.llm import (
    byte_pairs,
    decontamination,
    jaccard_join,
    language_id,
    length_buckets,
    personal_data,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from hypemeter.plans.scratch import scratch_path, stored
from hypemeter.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and report what the files hold:
    each document's start, number of ids and checksum of the ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_pairs.encode_texts(docs, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned on three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = language_id.fit_languages(docs.where(~held_out), language_id.read_pieces())
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned on four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where(~held_out), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by sharing 85 percent of their 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard_join.similar_documents(docs, shingle_words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat benchmark texts, and which."""
    return decontamination.benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector")
    )
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts of the fixed formats, a digest of their
    places, and all places found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_candidates(docs))
    fixed = list(personal_data.FORMATS)
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in fixed),
        F.sha2(personal_data.span_text(fixed), 256).alias("base_sha256"),
        personal_data.span_text(personal_data.KINDS).alias("spans"),
    )


def token_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every document: its length in tokens, its bucket's length and the batch."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = stored(length_buckets.count_tokens(docs).select("doc_id", "n_tokens"), "token-counts")
    return length_buckets.pack_batches(counted)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding without gaps, in steps of 1/64."""
    entries = F.col("embedding").cast("array<double>")
    unusable = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(entries, lambda c: F.floor(64 * c) + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").where(~unusable).select("vec_id", steps.alias("vector"))
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    shares = [] if model is None else model.explained.tolist()
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
