"""Mix sources to target weights by systematic sampling.

A source's target determines the expected number of copies of each of its documents. The cumulative sum of these
values, shifted by one random offset per source, assigns each document an interval, and the document is emitted once
per integer in that interval. Its copy count is therefore always the expected value rounded up or down. Because
documents are ordered by size, the sampled word count is within about one document of the target, whereas independent
sampling would be off by many.

No source is sorted in a single task. Running totals are computed within strata of similarly sized documents, large
strata are split further, and only counts are combined across strata. The text column is not involved in this step.
The copies guaranteed to every document in a source are emitted without shuffling the text; only documents that may
have been sampled for an extra copy are shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.llm.frames import restore_columns, stash_columns
from lotline.llm.text import split_on_whitespace, text_or_empty
from lotline.operators.joins import lookup_join, salted_join, bloom_filter_join
from lotline.operators.numbering import number_rows
from lotline.operators.ordered import Running, with_running_aggregates
from lotline.scratch import Stored, materialize, materialize_with_stats

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copy counts use fixed-point arithmetic so that their running total is exact.
_FIXED_POINT_SCALE = 2**24
_SIZE_CLASSES_PER_DOUBLING = 16
# Each size class is hashed into this many strata to avoid skew when many documents have the same length.
_STRATA_PER_CLASS = 16
_DOCUMENT_KEYS = ["source", "key", "version"]


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that uses ``weights`` for the listed sources and ``others`` as the default."""
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_exprs, F.lit(others))
    )


def cycling_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = number_rows(
            sources, [F.asc_nulls_last("source")], "rank", start=0
        )
        return ranked_sources.withColumn(
            "weight",
            F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)],
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``total_share`` times the corpus word count across sources by weight.

    Each target is capped at ``max_epochs`` times the source size. Any excess is redistributed to the other sources by
    weight, and is dropped only if every source with a positive weight is capped. The mix is deterministic for a given
    ``seed``.
    """

    weighting: Weighting
    total_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled) to each row.

    Null is treated as a regular source. Null or empty text has size 0, and a source with no words gets no copies.
    Rows with the same key, source and text all count towards the sizes, but are sampled together and get the same copy
    count. Documents of equal size are ordered by a seeded hash, so the result is independent of row order and
    partitioning. Word counts cover the full text. Empty input returns no rows, and output columns overwrite input
    columns of the same name.
    """
    df = _with_document_keys(docs, key, source, text)
    plan_df = salted_join(
        df, _sample_documents(df, config).documents, _DOCUMENT_KEYS, match_nulls=True
    )
    return restore_columns(
        plan_df,
        docs,
        "size",
        "source_size",
        "target",
        "copies",
        taken=F.col("size") * F.col("copies"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each input row unchanged, repeated by the copy count from :func:`plan_mix`."""
    df = _with_document_keys(docs, key, source, text)
    sample = _sample_documents(df, config)
    min_copies = _fixed_point_to_int(F.col("expected")).cast("int")
    docs_with_rates = lookup_join(df, sample.sources, "source", match_nulls=True)
    base_copies = docs_with_rates.withColumn(
        "repeat", F.explode(F.array_repeat(F.lit(0), min_copies))
    )

    extra_copy_keys = materialize_with_stats(
        sample.documents.filter(F.col("copies") > min_copies).select(*_DOCUMENT_KEYS)
    )
    extra_copies = bloom_filter_join(
        docs_with_rates.filter(F.col("expected") % _FIXED_POINT_SCALE > 0),
        extra_copy_keys,
        _DOCUMENT_KEYS,
        match_nulls=True,
    )
    return restore_columns(base_copies, docs).union(restore_columns(extra_copies, docs))


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``target`` word count for each ``source``, given its ``source_size``."""
    weighted_sources = materialize(
        config.weighting(sources).select("source", "source_size", "weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * config.max_epochs

    # Water-filling: each iteration raises the words per unit of weight to redistribute the excess from capped sources.
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = weighted_sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (config.total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return weighted_sources.select(
                "source",
                "source_size",
                F.least(max_target, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_document_keys(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """Add the join keys, including ``version``, a text hash that distinguishes documents with null or duplicate keys."""
    content = text_or_empty(text)
    return stash_columns(
        docs,
        source=quoted(source),
        key=quoted(key),
        version=F.xxhash64(content),
        text=content,
    )


class _SamplingResult(NamedTuple):
    """The sampling rate (``expected``) for each source and the sampled copy count for each distinct document."""

    sources: Stored
    documents: DataFrame


def _sample_documents(df: DataFrame, config: MixConfig) -> _SamplingResult:
    size = F.size(split_on_whitespace(F.col("text"))).cast("long").alias("size")
    doc_hash = F.xxhash64(F.lit(config.seed), "key", "version")
    size_class = F.floor(
        F.log2(F.col("size") * F.col("count") + 1) * _SIZE_CLASSES_PER_DOUBLING
    )
    stratum = size_class * _STRATA_PER_CLASS + F.pmod(
        doc_hash, F.lit(_STRATA_PER_CLASS)
    )
    distinct_docs = (
        df.groupBy(*_DOCUMENT_KEYS, size)
        .count()
        .withColumns({"lot": doc_hash, "stratum": stratum})
    )
    ranked_docs = with_running_aggregates(
        distinct_docs,
        ["source", "stratum"],
        ["lot", "version"],
        earlier=Running(F.sum, F.lit(1)),
    )

    total_words = F.sum(F.col("size") * F.col("count")).alias("words")
    strata = materialize(
        ranked_docs.groupBy("source", "stratum").agg(
            F.count("*").alias("documents"), total_words
        )
    )
    targets = compute_source_targets(
        strata.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    rate = F.zeroifnull(
        F.round(F.try_divide("target", "source_size") * _FIXED_POINT_SCALE)
    ).cast("long")
    sources = materialize_with_stats(targets.withColumn("expected", rate))
    stratum_offset = F.sum("documents").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - F.col("documents")
    strata = strata.select("source", "stratum", stratum_offset.alias("before"))
    strata = lookup_join(strata, sources, "source", match_nulls=True)

    expected_copies = F.col("expected")
    random_offset = F.pmod(
        F.xxhash64(F.lit(config.seed), "source"), F.lit(_FIXED_POINT_SCALE)
    )
    interval_start = random_offset + expected_copies * (
        F.col("before") + F.zeroifnull("earlier")
    )
    copies = _fixed_point_to_int(
        interval_start + expected_copies
    ) - _fixed_point_to_int(interval_start)
    docs_with_offsets = lookup_join(
        ranked_docs, strata, ["source", "stratum"], match_nulls=True
    )
    copy_counts = docs_with_offsets.select(
        *_DOCUMENT_KEYS,
        "size",
        "source_size",
        "target",
        "expected",
        copies.alias("copies")
    )
    return _SamplingResult(sources, copy_counts)


def _fixed_point_to_int(value: Column) -> Column:
    return F.shiftright(value, _FIXED_POINT_SCALE.bit_length() - 1)
