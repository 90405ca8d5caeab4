"""Find licence notices with a positional index of their rarest words.

Words are weighted by their inverse document frequency (IDF) in the corpus. A passage matches a template if it has most
of the template's weight near the expected positions. A match must therefore contain at least two of the template's
rarest words, so only those are indexed. Each indexed word in a document votes for the implied start of its templates.
Where two votes agree, the passage is scored and the template's key phrases are verified.

The index is a literal in the query plan and its size depends only on the templates. The scan requires no shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from lotline.llm.license_templates import LICENSE_NAMES, TEMPLATES, LicenseTemplate
from lotline.llm.text import (
    array_indices,
    normalized_words,
    tokenize_phrase,
    text_or_empty,
)

_TEMPLATE_TYPE = "array<struct<label:string, words:array<string>, shares:array<double>, key_phrases:array<string>>>"
# A vote is packed into one integer for fast sorting: template index * _VOTES_PER_TEMPLATE + start position.
_VOTES_PER_TEMPLATE = 2**33


def compute_idf_weights(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> dict[str, float]:
    """Compute the smoothed IDF of every template word over all ``docs``. Each weight is at least 1."""
    vocabulary = sorted(
        {word for template in templates for word in tokenize_phrase(template.text)}
    )
    matched_words = F.array_distinct(
        F.filter(
            normalized_words(text_or_empty(text_col)),
            lambda word: word.isin(vocabulary),
        )
    )
    doc_frequencies = dict(
        docs.select(F.explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = docs.count()
    return {
        word: 1 + math.log((n_docs + 1) / (doc_frequencies.get(word, 0) + 1))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    weights: Mapping[str, float],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    text_col: str = "text",
    min_score: float = 0.75,
    tolerance: int = 4,
) -> DataFrame:
    """Scan for licences and add ``n_words``, ``mentions`` and ``notices``. Positions are 0-based word offsets.

    ``mentions`` holds the ``start`` and ``label`` of every exact match of a phrase in ``names``.
    ``notices`` holds the ``start``, ``label`` and ``score`` of every template match. The score is the fraction of the
    template's weight (see :func:`compute_idf_weights`) found within ``tolerance`` words of the expected positions, and
    must be at least ``min_score``. A reworded notice may be reported at several neighbouring starts. Both arrays are
    sorted, and are empty for null or empty text. Each row is scanned independently and in full, so duplicate rows get
    identical results. An empty input returns no rows, and result columns overwrite input columns of the same name.
    """
    template_records, postings = _build_template_index(templates, weights, min_score)
    name_records = [
        {"words": tokenize_phrase(phrase), "label": label}
        for phrase, label in names.items()
    ]
    anchor_words = sorted({*postings, *(name["words"][0] for name in name_records)})
    words = F.col("words")

    def find_mentions_at(position: Column) -> Column:
        known_names = _typed_literal(
            name_records, "array<struct<words:array<string>, label:string>>"
        )
        matched_names = F.filter(
            known_names,
            lambda name: F.slice(words, position + 1, F.size(name.words)) == name.words,
        )
        return F.transform(
            matched_names,
            lambda name: F.struct(position.alias("start"), name.label.alias("label")),
        )

    def get_votes_at(position: Column) -> Column:
        word_postings = F.coalesce(
            _typed_literal(postings, "map<string, array<bigint>>")[words[position]],
            F.array(),
        )
        return F.transform(word_postings, lambda posting: posting + position)

    def is_candidate_vote(vote: Column, index: Column) -> Column:
        return ~F.get("votes", index - 1).eqNullSafe(vote) & (
            F.get("votes", index + 1) - vote <= tolerance
        )

    def verify_candidate(vote: Column) -> Column:
        template_index = F.round(vote / _VOTES_PER_TEMPLATE).cast("int")
        start = (vote - template_index * F.lit(_VOTES_PER_TEMPLATE)).cast("int")
        return _match_template(
            words,
            _typed_literal(template_records, _TEMPLATE_TYPE)[template_index],
            start,
            tolerance,
        )

    work_df = with_columns_evaluated_once(
        stash_columns(docs, text=text_or_empty(text_col)),
        words=normalized_words(F.col("text")),
    )
    work_df = with_columns_evaluated_once(
        work_df,
        telling=F.filter(
            array_indices(words), lambda position: words[position].isin(anchor_words)
        ),
    )
    work_df = with_columns_evaluated_once(
        work_df, votes=F.sort_array(F.flatten(F.transform("telling", get_votes_at)))
    )
    notices = F.transform(F.filter("votes", is_candidate_vote), verify_candidate)
    work_df = with_columns_evaluated_once(
        work_df,
        n_words=F.size(words).cast("long"),
        mentions=F.sort_array(F.flatten(F.transform("telling", find_mentions_at))),
        notices=F.sort_array(
            F.filter(notices, lambda notice: notice.score >= min_score)
        ),
    )
    return restore_columns(work_df, docs, "n_words", "mentions", "notices")


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_template_index(
    templates: Sequence[LicenseTemplate], weights: Mapping[str, float], min_score: float
) -> tuple[list, dict]:
    """Build template records with normalized word weights, and postings (votes at position 0) for the rarest words."""
    template_records, postings = [], defaultdict(list)
    for template_index, template in enumerate(templates):
        words = tokenize_phrase(template.text)
        if len(words) < 2:
            raise ValueError(
                f"The template of {template.label} needs at least two words"
            )
        total_weight = sum(weights[word] for word in words)
        normalized_weights = [weights[word] / total_weight for word in words]
        phrases = [
            f" {' '.join(tokenize_phrase(phrase))} " for phrase in template.key_phrases
        ]
        template_records.append(
            {
                "label": template.label,
                "words": words,
                "shares": normalized_weights,
                "key_phrases": phrases,
            }
        )

        # The minimum weight a passage would be missing if it had only one of the words indexed so far.
        missing_weight = -max(normalized_weights)
        for position in sorted(
            range(len(words)), key=lambda index: -normalized_weights[index]
        ):
            postings[words[position]].append(
                template_index * _VOTES_PER_TEMPLATE - position
            )
            missing_weight += normalized_weights[position]
            if missing_weight > 1 - min_score:
                break
    return template_records, postings


def _match_template(
    words: Column, template: Column, start: Column, tolerance: int
) -> Column:
    """Score a template against the passage at ``start``. The score is null if a key phrase is missing."""

    def slice_with_tolerance(position: Column, length: Column | int) -> Column:
        slice_start = F.greatest(position - tolerance, F.lit(0))
        return F.slice(
            words,
            slice_start + 1,
            F.greatest(position + length + tolerance - slice_start, F.lit(0)),
        )

    def has_key_phrases(passage: Column) -> Column:
        return F.forall(template.key_phrases, lambda phrase: passage.contains(phrase))

    def score_word(word: Column, offset: Column) -> Column:
        return F.when(
            F.array_contains(slice_with_tolerance(start + offset, 1), word),
            template.shares[offset],
        ).otherwise(0.0)

    passage = F.concat(
        F.lit(" "),
        F.array_join(slice_with_tolerance(start, F.size(template.words)), " "),
        F.lit(" "),
    )
    score = F.aggregate(
        F.transform(template.words, score_word),
        F.lit(0.0),
        lambda acc, weight: acc + weight,
    )
    return F.struct(
        F.greatest(start, F.lit(0)).alias("start"),
        template.label.alias("label"),
        F.when(F.exists(F.array(passage), has_key_phrases), F.round(score, 6)).alias(
            "score"
        ),
    )
