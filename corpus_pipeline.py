"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage checkpoints its output as Parquet in the shared checkpoint directory, so losing an executor recomputes at
most part of one stage. A checkpoint is deleted as soon as the next one is complete.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER

Every stage processes the full text, passes through extra columns of any name, and returns no rows for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.llm.decontamination import decontaminate
from lotline.llm.line_rules import filter_by_quality
from lotline.llm.mixing import mix_sources
from lotline.llm.queries import NUM_SHARDS, TRAINING_MIX, read_corpus_table
from lotline.llm.sharding import repartition_by_shard, write_shards
from lotline.llm.simhash import drop_near_duplicates
from lotline.scratch import materialize_chain
from lotline.session import build_session


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest.

    Null and empty texts are rejected, duplicate rows get the same result, and ``n_chars`` is recomputed after cleaning.
    """
    cleaned_df = filter_by_quality(docs)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return cleaned_df.select(
        *(n_chars if name == "n_chars" else quoted(name) for name in cleaned_df.columns)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, null and empty texts form one group, and exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Upsampled copies keep their id.

    Null is treated as a separate source, null text counts as zero words, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs, TRAINING_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a slot and a shard, then repartition by shard.

    Rows with the same id, including null, share a shard. Existing ``slot`` and ``shard`` columns are overwritten.
    """
    return repartition_by_shard(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return materialize_chain(
        docs, (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    )


def main() -> None:
    """Run the pipeline, write one directory per shard, and print the document count of each shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output).orderBy(
        "shard"
    ).show(NUM_SHARDS)


if __name__ == "__main__":
    main()
