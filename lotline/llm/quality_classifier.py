"""Supervised document quality classification, using an interpretable model whose terms can be inspected as tables.

Features are language-agnostic statistics of the full text. They are computed on the executors, for a bounded sample
of labelled documents during training and for all documents during scoring. Neither step shuffles the text column.
"""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from lotline.llm.frames import restore_columns, stash_columns, pickle_module_by_value
from lotline.llm.text import text_or_empty
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize

pickle_module_by_value(__name__)

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&<>~^=_@{}[]\\",
    "bars": b"|",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "line_length",
    "repeated_lines",
    "unfinished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Texts must be non-null."""
    class_masks = np.array(
        [
            [byte in members for byte in range(256)]
            for members in _BYTE_CLASSES.values()
        ],
        float,
    )
    feature_matrix = np.zeros((len(texts), len(FEATURES)))
    for row, value in zip(feature_matrix, texts.cast(pa.large_binary())):
        text = value.as_py()
        if words := text.split():
            byte_fractions = (
                class_masks
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / len(text)
            )
            row[:] = [
                *byte_fractions,
                *_extract_word_features(words),
                *_extract_line_features(text, len(words)),
            ]
    return feature_matrix


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier for a binary (0 or 1) ``label`` on the text of ``docs``, joined to ``labels`` on ``key``.

    Uses at most ``max_training_rows`` examples, sampled by key hash so that training is reproducible. Labels that are
    null, have a null key or match no document are ignored, and examples are deduplicated. With no training examples,
    the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    def sample_by_key_hash(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .orderBy(F.xxhash64("key"), *df.columns)
            .limit(max_training_rows)
        )

    valid_labels = labels.select(
        quoted(key).alias("key"), (quoted(label).cast("int") > 0).alias("label")
    ).dropna()
    texts = docs.select(quoted(key).alias("key"), text_or_empty(text).alias("text"))
    examples = lookup_join(texts, sample_by_key_hash(valid_labels), "key").select(
        "key", "label", extract_features_udf("text").alias("features")
    )
    sample = sample_by_key_hash(materialize(examples)).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix),
        sample["label"].to_numpy().astype(float),
        boosting,
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1.

    The score depends only on the full text, so duplicate rows get the same score, as do all null and empty texts.
    Empty input returns no rows, and an existing ``score`` column is overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return restore_columns(
        stash_columns(docs, text=text_or_empty(text)), docs, score=score_udf("text")
    )


def _extract_word_features(words: list[bytes]) -> list[float]:
    word_count = len(words)
    frequencies = Counter(words)
    return [
        math.log1p(word_count),
        len(b"".join(words)) / word_count,
        len(frequencies) / word_count,
        max(frequencies.values()) / word_count,
    ]


def _extract_line_features(text: bytes, word_count: int) -> list[float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    return [
        word_count / len(lines),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line[-1] not in b".!?\"'" for line in lines) / len(lines),
    ]
