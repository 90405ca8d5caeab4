"""Join strategies that handle data skew."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline import settings
from lotline.functions.columns import all_of, any_of, as_list, quoted
from lotline.scratch import Stored, materialize_with_stats

_FILTERING_JOIN_TYPES = ("left_semi", "left_anti")
_LOOKUP_JOIN_TYPES = ("inner", "left", *_FILTERING_JOIN_TYPES)
# Expected sample size for a key with enough rows to fill one task.
_SAMPLES_PER_TASK = 100
# Use several tiles per task to smooth out uneven hash partitioning.
_TILES_PER_TASK = 4
# Each Bloom filter block has eight 64-bit words, and a key sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 16
# Broadcast size of one block, as :func:`materialize_with_stats` would measure it.
_BLOCK_BYTES = 176


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per join key.

    The lookup table is materialized to measure its size, and broadcast if small. Otherwise ``inner`` and ``left`` joins
    use :func:`salted_join`, and ``left_semi`` and ``left_anti`` joins use :func:`bloom_filter_join`.
    """
    materialized = (
        lookup if isinstance(lookup, Stored) else materialize_with_stats(lookup)
    )
    if materialized.is_small and how in _LOOKUP_JOIN_TYPES:
        return join_on(
            df, F.broadcast(materialized.table), as_list(on), how, match_nulls
        )
    if how in _FILTERING_JOIN_TYPES:
        return bloom_filter_join(df, materialized, on, how, match_nulls)
    return salted_join(df, materialized.table, on, how, match_nulls)


def bloom_filter_join(
    df: DataFrame,
    lookup: Stored,
    on: str | Sequence[str],
    how: str = "left_semi",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a semi or anti join, shuffling only the rows that pass :func:`apply_bloom_filter`.

    Rejected rows are guaranteed to have no match. An anti join rescans ``df`` to include them without a shuffle.
    """
    if how not in _FILTERING_JOIN_TYPES:
        raise ValueError(f"A {how} join cannot be screened")
    joined_df = salted_join(
        apply_bloom_filter(df, lookup, on), lookup.table, on, how, match_nulls
    )
    if how == "left_semi" or not _count_bloom_blocks(lookup):
        return joined_df
    return joined_df.union(
        _probe_bloom_filter(df, lookup, on)
        .filter(~F.col("_may_match"))
        .drop("_may_match")
    )


def apply_bloom_filter(
    df: DataFrame, lookup: Stored, on: str | Sequence[str], spare: Column | None = None
) -> DataFrame:
    """Drop most rows whose key is not in ``lookup``, without shuffling ``df``. Rows matching ``spare`` are always kept.

    There are no false negatives, even for null keys. Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007)
    capped at the broadcast limit. At 32 MiB and ten million keys, the false positive rate is 1%. Filtering is skipped
    when there is at most one bit per key, since it would remove almost no rows.
    """
    if not _count_bloom_blocks(lookup):
        return df
    may_match = F.col("_may_match")
    return (
        _probe_bloom_filter(df, lookup, on)
        .filter(may_match if spare is None else may_match | spare)
        .drop("_may_match")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that is large or grows with the input, salting hot keys.

    Both sides are shuffled. Rows with a hot key are spread across partitions, and its lookup row is replicated to each.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = as_list(on)
    key_hash = _key_hash(lookup, keys)
    hot_hashes = _find_hot_key_hashes(df, key_hash)
    if not hot_hashes:
        return join_on(df, lookup, keys, how, match_nulls)

    # Use the salt directly as the partition ID, since hashing it would send several salts of a hot key to one task.
    # Unlike a random salt, it is deterministic across task retries. The row hash spreads a key concentrated in one
    # input partition, and the input partition ID spreads identical rows.
    num_partitions = settings.shuffle_partitions(df.sparkSession)
    is_hot = key_hash.isin(hot_hashes)
    default_salt = F.pmod(key_hash, F.lit(num_partitions)).cast("int")
    hot_key_salt = (
        F.pmod(_row_hash(df), F.lit(num_partitions)) + F.spark_partition_id()
    ) % num_partitions
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, hot_key_salt).otherwise(default_salt)
    )
    lookup_salts = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
    ).otherwise(F.array(default_salt))
    replicated_df = lookup.withColumn("_salt", F.explode(lookup_salts))
    salted_df = salted_df.repartitionById(num_partitions, "_salt")
    replicated_df = replicated_df.repartitionById(num_partitions, "_salt")
    return join_on(
        salted_df,
        replicated_df.hint("merge"),
        keys,
        how,
        match_nulls,
        also_equal=["_salt"],
    ).drop("_salt")


def merge_join(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Full outer join on a key unique to each row on both sides. Small change sets avoid shuffling ``target_df``.

    Spark cannot broadcast in a full outer join, so the broadcast path finds unmatched changes separately.
    """
    changes = materialize_with_stats(changes_df)
    if not changes.is_small:
        return target_df.join(changes.table, key, "full")
    unmatched_df = lookup_join(
        changes.table,
        lookup_join(target_df.select(key), changes, key, "left_semi"),
        key,
        "left_anti",
    )
    return lookup_join(target_df, changes, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_id: str
) -> DataFrame:
    """Run an inner join that distributes keys with many right-side rows across tasks.

    Those rows are hashed into tiles by ``right_id``, and the matching left-side rows are replicated to every tile.
    """
    num_partitions = settings.shuffle_partitions(left.sparkSession)
    rows_per_tile = math.isqrt(settings.task_rows(left.sparkSession))
    tile_count = F.least(
        F.ceil(F.count("*") / rows_per_tile), F.lit(_TILES_PER_TASK * num_partitions)
    ).alias("_tiles")
    hot_keys = materialize_with_stats(
        right.groupBy(*keys).agg(tile_count).filter(F.col("_tiles") > 1)
    )
    if not hot_keys.rows:
        return left.join(right, list(keys))

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        # An explicit partition count stops AQE from coalescing tiles with small input but large output.
        tiled_df = (
            lookup_join(df, hot_keys, keys, "left")
            .withColumn("_tile", tile)
            .drop("_tiles")
        )
        return tiled_df.repartition(num_partitions, *keys, "_tile")

    tiles_per_key = F.coalesce("_tiles", F.lit(1))
    left_tiles = F.explode(F.sequence(F.lit(0), tiles_per_key - 1))
    right_tile = F.pmod(F.xxhash64(right_id), tiles_per_key)
    return (
        partition_by_tile(left, left_tiles)
        .join(partition_by_tile(right, right_tile), [*keys, "_tile"])
        .drop("_tile")
    )


def build_data_skipping_filter(
    df: DataFrame, column: str, num_buckets: int = 64
) -> Column:
    """Build a range predicate for data skipping that covers all values of the integer ``column`` in ``df``."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(F.col(column) / ((max_value - min_value) // num_buckets + 1))
    bounds = df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return any_of(F.col(column).between(lower, upper) for _, lower, upper in bounds)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the integer ``key`` values in ``keys_df``. Small key sets skip most of the data."""
    keys = materialize_with_stats(keys_df.select(key).distinct())
    return lookup_join(
        df.filter(build_data_skipping_filter(keys.table, key)), keys, key, "left_semi"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Join on same-named columns, keeping the left copies. ``match_nulls`` enables null-safe equality on ``keys``."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate([*keys, *also_equal])}
    condition = all_of(
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if match_nulls and key in keys
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _count_bloom_blocks(lookup: Stored) -> int:
    """Return the number of Bloom filter blocks, or 0 if the broadcast limit allows at most one bit per key."""
    num_blocks = min(
        lookup.rows // _KEYS_PER_BLOCK + 1,
        settings.broadcast_bytes(lookup.table.sparkSession) // _BLOCK_BYTES,
    )
    return num_blocks if num_blocks * 64 * len(_BLOOM_WORD_COLUMNS) > lookup.rows else 0


def _probe_bloom_filter(
    df: DataFrame, lookup: Stored, on: str | Sequence[str]
) -> DataFrame:
    """Probe a Bloom filter of the lookup keys and add the result as a non-null ``_may_match`` column."""
    num_blocks = _count_bloom_blocks(lookup)

    def add_hash_and_block(input_df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))
        return input_df.withColumn(
            "_hash", _key_hash(lookup.table, as_list(on))
        ).withColumn("_block", block)

    def bit_mask(word: str) -> Column:
        bit = (
            F.shiftright("_hash", 6 * _BLOOM_WORD_COLUMNS.index(word))
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit)

    bloom_df = (
        add_hash_and_block(lookup.table)
        .groupBy("_block")
        .agg(*(F.bit_or(bit_mask(word)).alias(word) for word in _BLOOM_WORD_COLUMNS))
    )
    may_match = all_of(
        F.col(word).bitwiseAND(bit_mask(word)) != 0 for word in _BLOOM_WORD_COLUMNS
    )
    probed_df = join_on(
        add_hash_and_block(df),
        F.broadcast(bloom_df),
        ["_block"],
        "left",
        match_nulls=False,
    )
    return probed_df.withColumn("_may_match", F.coalesce(may_match, F.lit(False))).drop(
        "_hash", "_block", *_BLOOM_WORD_COLUMNS
    )


def _key_hash(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to the types in ``lookup``, so both sides produce the same hash."""
    return F.xxhash64(
        *(F.col(key).try_cast(lookup.schema[key].dataType) for key in keys)
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, excluding floats and collections, whose rounding or order may change on recomputation."""
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search(r"\b(float|double|array|map|variant)\b", dtype)
    ]
    return F.hash(F.lit(0), *map(quoted, stable_cols))


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys estimated by sampling to exceed the per-task row limit.

    With n tasks, only the n most frequent keys matter, since any other key has fewer rows than the average task.
    """
    max_task_rows = settings.task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    counts_df = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") > max_task_rows * fraction).orderBy(
        F.desc("count")
    )
    return [
        row.hash
        for row in hot_keys_df.limit(
            settings.shuffle_partitions(df.sparkSession)
        ).collect()
    ]
