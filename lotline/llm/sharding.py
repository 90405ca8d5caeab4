"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts therefore differ by at most one, and adding or
removing a shard moves few documents between the others. Assigning a document takes one hash and one lookup in the
broadcast table.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import as_list, quoted
from lotline.llm.frames import numeric_array_literal, restore_columns, stash_columns

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table while still allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 2**20


def build_lookup_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard ID for each slot. ``shards`` is a shard count, or the active IDs if some have been removed."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError(f"There must be 1 to {slots} shards, not {len(shard_ids)}")

    permutations = {shard: _slot_permutation(shard, slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), slots):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int],
    key: str | Sequence[str] = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the ``key`` columns, not on the text. Null is treated as a regular key, and rows with the
    same key go to the same shard. Empty input returns no rows, and existing ``slot`` and ``shard`` columns are
    overwritten.
    """
    slot_to_shard = F.posexplode(
        numeric_array_literal(build_lookup_table(shards, slots), "int")
    ).alias("slot", "shard")
    lookup_df = docs.sparkSession.range(0, 1, numPartitions=1).select(slot_to_shard)
    slot = F.pmod(F.xxhash64(*map(quoted, as_list(key))), F.lit(slots)).cast("int")
    return restore_columns(
        stash_columns(docs, slot=slot).join(F.broadcast(lookup_df), "slot"),
        docs,
        "slot",
        "shard",
    )


def repartition_by_shard(
    docs: DataFrame,
    shards: int | Iterable[int],
    key: str | Sequence[str] = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Apply :func:`assign_shards`, repartition by shard, and sort each partition by shard and pseudorandom slot.

    Adaptive query execution splits large shards across tasks, even when the skew comes from a single hot key.
    """
    return (
        assign_shards(docs, shards, key, slots)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by shard, and return each shard's row and file counts."""
    sharded_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written_df = sharded_df.sparkSession.read.schema("slot int, shard int").parquet(
        path
    )
    file_row_counts = written_df.groupBy("shard", "_metadata.file_path").count()
    return file_row_counts.groupBy("shard").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The slot count is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    stride = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))
