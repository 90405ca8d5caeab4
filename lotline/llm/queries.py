"""Predefined queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a subset of the
documents, ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.decontamination import find_contamination
from lotline.llm.license_scan import scan_licenses, compute_idf_weights
from lotline.llm.line_rules import assess_quality
from lotline.llm.mixing import MixConfig, cycling_weights, plan_mix
from lotline.llm.quality_classifier import fit_quality_model, score_quality
from lotline.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    fit_randomness,
    generate_training_samples,
)
from lotline.llm.sharding import repartition_by_shard
from lotline.llm.simhash import find_near_duplicate_groups
from lotline.llm.token_counts import count_tokens
from lotline.llm.url_reputation import UrlRule, classify_urls, generate_weak_labels
from lotline.tables import table_path

NUM_SHARDS = 64
TRAINING_MIX = MixConfig(cycling_weights(5, 2, 1), total_share=1.5, max_epochs=2.0)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, removed line counts, and whether it passes the quality rules."""
    quality_df = assess_quality(_read_document_texts(spark, data_dir))
    return quality_df.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""
    docs = _read_document_texts(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(docs, fit_randomness(generate_training_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into 64 balanced shards."""
    return repartition_by_shard(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's rate of junk or spam pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), generate_weak_labels(pages), URL_RULES
    ).drop("url")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    docs = _read_document_texts(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    prediction = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", prediction
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, matched license notices, and best match score."""
    docs = _read_document_texts(spark, data_dir)

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(docs, compute_idf_weights(docs)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return plan_mix(docs, TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(_read_document_texts(spark, data_dir), path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words in 13-grams shared with the benchmark and the benchmark items matched."""
    return find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
