"""Tests for source mixing, sharding and token counting."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotline.llm.mixing import (
    MixConfig,
    fixed_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from lotline.llm.sharding import (
    repartition_by_shard,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from lotline.llm.token_counts import count_tokens, precompute_token_counts
from tests.comparing import assert_rows, column, plan_of, to_sorted_rows


@pytest.mark.parametrize(
    "total_share, targets",
    [
        (0.02, [10.0, 5.0, 5.0]),
        (0.1, [20.0, 40.0, 40.0]),
        (1.0, [20.0, 180.0, 800.0]),
        (5.0, [20.0, 180.0, 1600.0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(table, total_share, targets):
    sources_df = table(
        "source string, source_size long",
        ("a", 10),
        (None, 90),
        ("c", 800),
        ("unwanted", 100),
    )
    targets_df = compute_source_targets(
        sources_df, MixConfig(fixed_weights({"a": 2, None: 1, "c": 1}), total_share)
    )
    assert_rows(
        targets_df.select("source", "target"),
        [*zip(["a", None, "c"], targets), ("unwanted", 0.0)],
    )


def test_equal_length_documents_meet_target_regardless_of_partitioning(
    spark, tiny_limits
):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'hot' AS source"
    )
    config = MixConfig(fixed_weights({}, others=1.0), total_share=1.25)
    copies = dict(to_sorted_rows(plan_mix(docs_df, config).select("doc_id", "copies")))
    assert Counter(copies.values()) == {1: 750, 2: 250}
    assert (
        Counter(column(mix_sources(docs_df.repartition(7), config), "doc_id")) == copies
    )


@pytest.mark.parametrize("total_share", [0.4, 2.1])
def test_mix_matches_plan_for_integer_and_fractional_expected_copies(
    spark, total_share
):
    source_expr = "elt(int(id % 4) + 1, 'full', 'partial', 'unwanted', NULL) AS source"
    docs_df = spark.range(420).selectExpr(
        "id % 400 AS doc_id", "repeat('a ', int(id % 5)) AS text", source_expr
    )
    config = MixConfig(
        fixed_weights({"full": 9, "partial": 2, None: 1}), total_share, max_epochs=3.0
    )
    planned_rows = to_sorted_rows(
        plan_mix(docs_df, config).select("doc_id", "text", "source", "copies")
    )
    assert_rows(
        mix_sources(docs_df, config),
        [tuple(row) for *row, copies in planned_rows for _ in range(copies)],
    )


def test_lookup_table_is_balanced_and_resharding_moves_few_slots():
    original_lookup = build_lookup_table(50)
    slot_counts = Counter(original_lookup).values()
    assert len(slot_counts) == 50 and max(slot_counts) - min(slot_counts) == 1
    for shards in (51, set(range(50)) - {7}):
        assert sum(
            old != new for old, new in zip(original_lookup, build_lookup_table(shards))
        ) < 0.03 * len(original_lookup)


@pytest.mark.parametrize("shards, slots", [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_lookup_table_rejects_invalid_sizes(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_without_shuffle_and_writes_one_file_per_shard(spark, tmp_path):
    docs_df = spark.range(600).toDF("doc_id")
    path = str(tmp_path / "shards")
    assigned_df = assign_shards(docs_df, 3, slots=101)
    shard_by_slot = build_lookup_table(3, 101)
    assert "hashpartitioning" not in plan_of(assigned_df)
    assert all(
        shard_by_slot[slot] == shard for _, slot, shard in to_sorted_rows(assigned_df)
    )
    manifest_df = write_shards(repartition_by_shard(docs_df, 3, slots=101), path)
    assert_rows(spark.read.parquet(path), to_sorted_rows(assigned_df))
    assert_rows(
        manifest_df,
        [
            (shard, row_count, 1)
            for shard, row_count in Counter(column(assigned_df, "shard")).items()
        ],
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_tokenizer_across_cache_tiers(
    documents, tokenizer_path, file
):
    path = os.path.join(os.path.dirname(tokenizer_path), file)
    rng = random.Random(0)
    common = [
        *" " * 9,
        *"ab1!'\n\t",
        "'ll",
        "<|endoftext|>",
        *map(chr, range(0, 128, 2)),
        "\x1d",
        "\x0b",
    ]
    rare = [
        chr(code)
        for code in rng.sample(range(0x80, 0x20000), 3000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(rng.choices(common + rng.sample(rare, i % 2 * 40), k=60))
        for i in range(400)
    ]
    docs_df = documents(*texts)
    precomputed_counts = precompute_token_counts(path, entries=30)
    counts_df = count_tokens(
        docs_df, path, frequent=precomputed_counts, cache_entries=20
    )
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert len(precomputed_counts) == 30 and column(counts_df, "n_tokens") == list(
        map(len, encoded)
    )
    assert "Exchange" not in plan_of(counts_df)


def test_token_counts_match_sentencepiece(documents, tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "piece_bpe_32k.model")
    rng = random.Random(0)
    parts = [
        *" " * 9,
        *"ab1!'\n\t\0▁é語😀",
        " " * 19,
        "the",
        "ing",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)),
    ]
    encoded = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts], num_threads=1
    )
    assert column(count_tokens(documents(*texts), path), "n_tokens") == list(
        map(len, encoded)
    )
