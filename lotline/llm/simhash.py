"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Each text is read once and hashed to 64 bits. Fingerprints are deduplicated by an aggregation, so exact duplicates
enter the trie join (``hamming_join``) as a single key. Groups are the connected components of the resulting edges.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.llm.frames import restore_columns, stash_columns, pickle_module_by_value
from lotline.llm.hamming_join import find_hamming_edges
from lotline.llm.text import text_or_empty
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize, materialize_with_stats

pickle_module_by_value(__name__)

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# The text hash ("version") distinguishes documents with null or duplicate keys.
_DOCUMENT_KEYS = ["key", "version"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a non-null text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats. Words are split on
    ASCII whitespace and A-Z is lowercased. A text under ``shingle_words`` words is one shingle; no words gives zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py(), shingle_words)
                for value in texts.cast(pa.large_binary())
            ],
            "int64",
        )

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return only ``key``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    key in the connected component, or null if all its keys are null. Null and empty texts are duplicates of each
    other, as are repeated rows. Texts are hashed in full, a tied vote leaves its bit unset, empty input returns no
    rows, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, key, text, shingle_words, max_distance)
    component_id = F.col("head.key").alias("component_id")
    return groups.select(
        F.col("key").alias(key), "fingerprint", component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest key is kept, nulls last. Ties are broken by text hash, and arbitrarily among rows with
    the same key and text. All columns pass through unchanged, regardless of their names.
    """
    is_canonical = F.col("key").eqNullSafe(F.col("head.key")) & (
        F.col("version") == F.col("head.version")
    )
    duplicates = _assign_duplicate_groups(
        docs, key, text, shingle_words, max_distance
    ).filter(F.col("component_size") > 1)
    key_counts = duplicates.groupBy(
        *_DOCUMENT_KEYS, is_canonical.alias("is_head")
    ).count()
    duplicate_keys = materialize_with_stats(
        key_counts.filter(~F.col("is_head") | (F.col("count") > 1)).drop("count")
    )

    working_df = stash_columns(
        docs, key=quoted(key), version=F.xxhash64(text_or_empty(text))
    )
    deduped_df = lookup_join(
        working_df, duplicate_keys, _DOCUMENT_KEYS, "left_anti", match_nulls=True
    )
    tied_canonical_keys = duplicate_keys.reshaped(
        duplicate_keys.table.filter("is_head")
    )
    if not tied_canonical_keys.table.isEmpty():
        tied_df = lookup_join(
            working_df,
            tied_canonical_keys,
            _DOCUMENT_KEYS,
            "left_semi",
            match_nulls=True,
        )
        any_row = F.first(F.struct(*working_df.columns)).alias("row")
        deduped_df = deduped_df.union(
            tied_df.groupBy(*_DOCUMENT_KEYS).agg(any_row).select("row.*")
        )
    return restore_columns(deduped_df, docs)


def _assign_duplicate_groups(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint, its group size and the group's canonical document (``head``)."""
    text_hash = F.xxhash64(text_or_empty(text))
    fingerprint = simhash(text_or_empty(text), shingle_words)
    fingerprints = materialize(
        docs.select(quoted(key), text_hash, fingerprint).toDF(
            *_DOCUMENT_KEYS, "fingerprint"
        )
    )
    sort_key = F.struct(F.isnull("key").alias("is_keyless"), *_DOCUMENT_KEYS)
    aggregates = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )

    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("component_size")
    )
    group_lookup = lookup_join(duplicates, groups, "component").select(
        "fingerprint", "head", "component_size"
    )
    singleton_defaults = {
        "head": F.coalesce("head", sort_key),
        "component_size": F.coalesce("component_size", F.lit(1)),
    }
    return lookup_join(fingerprints, group_lookup, "fingerprint", "left").withColumns(
        singleton_defaults
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        len(words) - width + 1,
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(),
        minlength=2048,
    )
    votes = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])
