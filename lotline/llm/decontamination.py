"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A passage that meets the containment threshold
must contain a shingle from the window's prefix, i.e. its few rarest shingles (Chaudhuri, Ganti and Kaushik, 2006).
Only prefixes are joined, so a phrase that is frequent in the corpus generates no candidates as long as the window has
a rarer one. The offset gives the window's implied start. Candidates that pass the length and position filters are
verified by computing exact containment on a passage of the same length as the window.

The corpus is tokenized once, keeping only the positions of benchmark shingles. A size-bounded Bloom filter prefilters
them, which avoids shuffling every word when the benchmark is too large to broadcast. Only documents with a candidate
are tokenized again. Values are collected only per distinct text, so duplicates and common passages do not create hot
keys.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from lotline.llm.text import normalized_words, text_or_empty
from lotline.operators.joins import lookup_join, salted_join, apply_bloom_filter
from lotline.scratch import materialize, materialize_with_stats

_DIGEST_BYTES = 24


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for contamination detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a passage
    of the same length that has at least the fraction ``min_containment`` of its shingles (``shingle_words`` words each)
    at the same offsets; 1 requires an exact match. A document is contaminated if it has matches and they cover at least
    ``min_hit_percent`` of its words. Matching ignores ASCII case and ASCII punctuation.
    """

    window_words: int = 13
    shingle_words: int = 4
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the containment lies above 0 and at most at 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Check documents for overlap with a ``benchmark`` that has ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit`` (the number of matched words), ``spans`` (their 0-based, end-exclusive ranges),
    ``items`` (the distinct matched ids, sorted as strings) and ``contaminated``. Results depend only on the text, so
    duplicate rows get identical results. Null document or item text is treated as empty. An item with a null id counts
    towards hits but is not listed, and an empty benchmark matches nothing. Texts are searched in full, an empty input
    returns no rows, and result columns overwrite input columns of the same name.
    """
    work_df = _with_digests(docs, text_col)
    joined_df = salted_join(
        work_df,
        materialize(_compute_overlap_per_text(work_df, benchmark, config)),
        "digest",
    )
    return restore_columns(
        joined_df, docs, "n_words", "n_hit", "spans", "items", "contaminated"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    work_df = _with_digests(docs, text_col)
    contaminated_digests = (
        _compute_overlap_per_text(work_df, benchmark, config)
        .filter("contaminated")
        .select("digest")
    )
    return restore_columns(
        lookup_join(work_df, contaminated_digests, "digest", "left_anti"), docs
    )


def _with_digests(docs: DataFrame, text_col: str) -> DataFrame:
    """Add a text digest. Texts with the same digest share results, so the hash must be collision-resistant."""
    digest = F.unhex(
        F.substring(F.sha2(text_or_empty(text_col), 256), 1, 2 * _DIGEST_BYTES)
    )
    return stash_columns(docs, text=text_or_empty(text_col), digest=digest)


def _compute_overlap_per_text(
    work_df: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = work_df.select("digest", "text")
    windows = materialize(_build_item_windows(benchmark, config.window_words))
    shingles = materialize(_build_window_shingles(windows, config))
    positions = materialize(_find_shingle_positions(texts, shingles))
    shared_positions = positions.filter("is_shared")
    candidates = materialize(
        _find_candidates(
            shared_positions, _select_prefix_shingles(shingles, shared_positions)
        )
    )
    matches = materialize(_verify_candidates(texts, candidates, config))

    hit_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("hit")
    partial_results = [
        positions.filter(F.col("position") == 0).select("digest", "n_words"),
        matches.select("digest", hit_positions),
        lookup_join(
            matches.select("digest", "window").distinct(), windows, "window"
        ).select("digest", "item"),
    ]
    text_stats = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_results
        )
        .groupBy("digest")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set("hit")).alias("hits"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    n_hit = F.size("hits").cast("long")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= config.min_hit_percent * F.col("n_words")
    )
    result_columns = {
        "n_hit": n_hit,
        "spans": _positions_to_spans(F.col("hits")),
        "contaminated": is_contaminated,
    }
    return text_stats.withColumns(result_columns).drop("hits")


def _window_starts(words: Column, width: int) -> Column:
    """Return the 1-based starts of sliding windows of ``width`` words. A shorter array yields a single window."""
    return F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))


def _min_shingle_matches(words: Column, config: OverlapConfig) -> Column:
    """Return the number of matching shingles a window needs to meet the containment threshold."""
    return F.ceil(
        F.size(_window_starts(words, config.shingle_words))
        * F.lit(config.min_containment).cast("decimal(10,9)")
    )


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        quoted("item_id").cast("string").alias("item"),
        text_or_empty("text").alias("text"),
    )
    items = with_columns_evaluated_once(
        items, words=normalized_words(F.col("text"))
    ).filter(F.size("words") > 0)
    windows = F.transform(
        _window_starts(F.col("words"), width),
        lambda start: F.array_join(F.slice("words", start, width), " "),
    )
    return items.select(F.explode(F.array_distinct(windows)).alias("window"), "item")


def _build_window_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    words = F.col("words")
    width = config.shingle_words
    hashes = F.transform(
        _window_starts(words, width),
        lambda start: F.xxhash64(F.slice(words, start, width)),
    )
    return with_columns_evaluated_once(
        windows.select("window").distinct(), words=F.split("window", " ")
    ).select(
        "window",
        F.size(words).alias("length"),
        F.least(F.size(words), F.lit(width)).alias("width"),
        (
            F.size(_window_starts(words, width))
            - _min_shingle_matches(words, config)
            + 1
        ).alias("prefix_length"),
        F.posexplode(hashes).alias("offset", "shingle"),
    )


def _find_shingle_positions(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find the positions of benchmark shingles in each text. Position 0 is always kept to record the word count."""
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    position = F.zeroifnull("position")
    hashes = [
        F.xxhash64(
            "word", *(F.get("words", position + offset) for offset in range(1, width))
        )
        for width in widths
    ]
    corpus_shingles = (
        with_columns_evaluated_once(texts, words=normalized_words(F.col("text")))
        .select(
            "digest", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .select("digest", F.size("words"), position, F.explode(F.array(*hashes)))
        .toDF("digest", "n_words", "position", "shingle")
    )
    benchmark_shingles = materialize_with_stats(
        shingles.select("shingle", F.lit(True).alias("is_shared")).distinct()
    )
    is_first = F.col("position") == 0
    prefiltered_df = materialize(
        apply_bloom_filter(
            corpus_shingles, benchmark_shingles, "shingle", spare=is_first
        )
    )
    return lookup_join(prefiltered_df, benchmark_shingles, "shingle", "left").filter(
        F.col("is_shared") | is_first
    )


def _select_prefix_shingles(shingles: DataFrame, positions: DataFrame) -> DataFrame:
    """Select the rarest shingles of each window, then drop those that are absent from the corpus."""
    shingle_counts = lookup_join(
        shingles, positions.groupBy("shingle").count(), "shingle", "left"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    prefix_shingles = shingle_counts.withColumn("rarity", rarity_rank).filter(
        F.col("rarity") <= F.col("prefix_length")
    )
    return prefix_shingles.filter(F.col("count") > 0).select(
        "shingle", "window", "offset", "length"
    )


def _find_candidates(positions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each text, collect the windows that share a prefix shingle with it and fit at the implied start."""
    start = F.col("position") - F.col("offset")
    max_start = F.col("n_words") - F.col("length")
    in_bounds_df = lookup_join(positions, prefixes, "shingle").filter(
        (max_start >= 0) & start.between(0, max_start)
    )
    candidate_windows = F.collect_set(
        F.struct(start.alias("start"), "length", "window")
    )
    return in_bounds_df.groupBy("digest").agg(candidate_windows.alias("tries"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: OverlapConfig
) -> DataFrame:
    window_words = F.col("wanted")
    passage_words = F.col("found")
    width = config.shingle_words
    matched_starts = F.filter(
        _window_starts(window_words, width),
        lambda start: F.slice(window_words, start, width)
        == F.slice(passage_words, start, width),
    )
    # Semi-join on digest and deduplicate first, so only texts with candidates are shuffled for the join, once each.
    candidate_texts = lookup_join(
        texts, candidates.select("digest"), "digest", "left_semi"
    ).distinct()
    candidate_texts = with_columns_evaluated_once(
        candidate_texts.join(candidates, "digest"),
        words=normalized_words(F.col("text")),
    )
    passages = with_columns_evaluated_once(
        candidate_texts.select("digest", "words", F.inline("tries")),
        wanted=F.split("window", " "),
        found=F.slice("words", F.col("start") + 1, F.col("length")),
    )
    is_match = (window_words == passage_words) | (
        F.size(matched_starts) >= _min_shingle_matches(window_words, config)
    )
    return (
        passages.filter(is_match)
        .select("digest", "start", "length", "window")
        .distinct()
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous, end-exclusive spans."""
    first_positions = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    last_positions = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
