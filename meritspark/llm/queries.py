"""Corpus jobs over a folder of tables, each `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_path
from ..sources.tables import read_table
from . import (
    decontamination, exact_dedup, language_model, lexical_search, line_dedup, mixing, near_dedup, secrets,
    sharding, toxicity, vector_dedup, whitening)
from .text import fold, text_or_empty


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of each document, with a digest of its text."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    docs = read_table(spark, tables_dir, "documents")
    index = exact_dedup.build_index(docs, new_output_path(spark, "text-index"))
    return exact_dedup.find_copies(docs, index)


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in a shuffled corpus of 40 shards, equal in rows."""
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shard_rows(docs, "doc_id", shards=40).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.with_copies(docs, mixing.source_rates(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document: counts by kind, all spans, and a digest of those
    that are telling on their own."""
    found = secrets.credential_spans(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
        of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, if any."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four folds in five."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id")) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each document under a language model trained on four folds in five."""
    texts = language_model.tokenize(read_table(spark, tables_dir, "documents"))
    training = texts.filter(fold(F.col("doc_id")) != 1)
    counts = language_model.count_tokens(training)
    vocabulary = language_model.read_vocabulary(counts)
    network = language_model.fit(training, vocabulary)
    return language_model.score(texts, counts, vocabulary, network).select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each embedding on up to 16 uncorrelated components of variance one, with
    how much each component explains and how exact the whitening is."""
    vectors = whitening.on_grid(read_table(spark, tables_dir, "embeddings"))
    fitted, distinct = whitening.fit(vectors)
    explained, error, rows = [], 0.0, 0
    if fitted:
        explained = (fitted.variances / (fitted.total_variance or 1.0)).tolist()
        error, rows = whitening.identity_error(distinct, fitted), fitted.rows
    return whitening.whiten(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item by the terms they share."""
    return lexical_search.rank_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other embeddings each one is nearly equal to, and the group they form."""
    return vector_dedup.linked_embeddings(read_table(spark, tables_dir, "embeddings"))
