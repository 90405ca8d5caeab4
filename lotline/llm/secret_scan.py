"""Detect credentials in text using regex patterns and a randomness model.

Three patterns match well-known formats. Any other long token is scored by two first-order character Markov models,
one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under the first.
Unlike an entropy threshold, this ignores ``getDefaultConnectionTimeout`` but flags a key of the same length.

Training is a single aggregation whose output is bounded by the alphabet size. Scanning is row-level, with no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    with_columns_evaluated_once,
    numeric_array_literal,
    restore_columns,
    stash_columns,
)
from lotline.llm.text import text_or_empty

# Characters used in keys and identifiers. Codes start at 1; code 0 is the start of a token or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_CHAR_CODES = len(ALPHABET) + 1

# Known formats: a value assigned to a credential-like name, a cloud access key ID, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_MIN_KNOWN_TOKEN_LENGTH = 20

# Common source code words that the model would not learn from a prose corpus.
_CODE_WORDS = (
    "abstract account adapter application array async authentication buffer build cache callback channel check class"
    " client column command config connection context controller count create database default delete document event"
    " exception execute factory file filter format function get handler http image index input instance interface"
    " job json key length library list load manager maximum message method module name network number object output"
    " package parse path project property provider query queue read request resource response result schema server"
    " service session set size source status stream string system table test thread timeout type update user"
    " validate value version view window worker write"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary strings, in bits) for each transition between character codes."""

    bits: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the token's total log-likelihood ratio in bits. Positive values suggest a random string."""
        lookup_table = numeric_array_literal(self.bits, "double")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )


def fit_randomness(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Train both Markov models on the ``sample`` column, labelled by the boolean ``is_random`` column.

    Rows with a null in either column are ignored. With no samples, the models are identical and no token scores as
    random.
    """
    transitions = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        transition_counts[is_random, transition] = count
        state_counts[is_random, transition // _NUM_CHAR_CODES] += count

    def compute_log_prob(is_random: bool, transition: int) -> float:
        total = (
            state_counts[is_random, transition // _NUM_CHAR_CODES]
            + smoothing * _NUM_CHAR_CODES
        )
        return math.log2((transition_counts[is_random, transition] + smoothing) / total)

    return RandomnessModel(
        tuple(
            round(
                compute_log_prob(True, transition)
                - compute_log_prob(False, transition),
                3,
            )
            for transition in range(_NUM_CHAR_CODES**2)
        )
    )


def generate_training_samples(
    docs: DataFrame,
    text: str = "text",
    sample_texts: int = 200,
    samples_per_class: int = 20_000,
) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Non-random samples are consecutive words from up to ``sample_texts`` texts and from a programming vocabulary,
    joined in common identifier and path styles. Random samples are digests of the same phrases in common key encodings.
    Each class has at most ``samples_per_class`` samples. Both limits apply only to training.
    """
    prose = _sample_texts(docs, text, sample_texts)
    prose_words = prose.select(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{2,20}\b"), 0).alias(
            "words"
        )
    )
    hashed_words = F.transform(
        F.split(F.lit(_CODE_WORDS), " "),
        lambda word: F.struct(F.hash(word, "id"), word.alias("word")),
    )
    code_words = docs.sparkSession.range(sample_texts).select(
        F.sort_array(hashed_words)["word"].alias("words")
    )

    trigrams = F.regexp_extract_all(
        F.array_join("words", " "), F.lit(r"\w+ \w+ \w+"), 0
    )
    phrases = (
        prose_words.union(code_words)
        .select(F.explode(trigrams).alias("phrase"))
        .distinct()
    )
    phrases = phrases.orderBy(F.md5("phrase")).limit(samples_per_class)
    phrase = F.col("phrase")
    digits = F.abs(F.xxhash64("phrase") % 10**16).cast("string")
    first_word = F.substring_index(phrase, " ", 1)
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    digest = F.sha1(phrase)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    identifier_variants = [
        *(
            F.replace(phrase, F.lit(" "), F.lit(separator))
            for separator in ("", "_", "-", "/")
        ),
        *(
            F.replace(F.upper(phrase), F.lit(" "), F.lit(separator))
            for separator in ("", "_")
        ),
        pascal_case,
        F.concat(
            first_word, F.left(digits, F.lit(1)), pascal_case, F.right(digits, F.lit(2))
        ),
        F.concat_ws("_", first_word, F.left(digits, F.lit(4)), pascal_case),
        F.concat_ws(
            "-", first_word, F.left(digits, F.lit(4)), F.right(digits, F.lit(2))
        ),
        digits,
    ]
    random_variants = [
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(F.translate(base64, "+/", "")),
    ]

    def select_variant(variants: list[Column], is_random: bool) -> Column:
        variant = F.elt(F.pmod(F.hash(phrase), F.lit(len(variants))) + 1, *variants)
        return F.struct(variant.alias("sample"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(
            F.array(
                select_variant(identifier_variants, False),
                select_variant(random_variants, True),
            )
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_length: int = 20,
    min_bits: float = 16.0,
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start`` and ``end``, sorted by start and then ``SECRET_KINDS`` order.

    Positions are zero-based code point offsets with an exclusive end. Matches of the same kind never overlap, but
    matches of different kinds may. A token of at least ``min_length`` characters is reported as ``random`` if its
    log-likelihood ratio is at least ``min_bits``, unless the entire token matches a known format.

    Each row is scanned independently and in full, so duplicate rows get identical matches. Null and empty texts have no
    matches. Empty input returns no rows, and an existing ``secrets`` column is overwritten.
    """
    known_token_pattern = f"^({SECRET_PATTERNS['access']}|{SECRET_PATTERNS['hex']})$"
    patterns = {**SECRET_PATTERNS, RANDOM_KIND: f"[{ALPHABET}]{{{min_length},}}"}
    conditions = {
        "assign": lambda match: F.length(
            F.regexp_extract(match, SECRET_PATTERNS["assign"], 2)
        )
        >= _MIN_ASSIGNED_VALUE_LENGTH,
        RANDOM_KIND: lambda match: ~match.rlike(known_token_pattern)
        & (model.log_ratio(match) >= min_bits),
    }

    def find_spans(kind: str) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            span = F.struct(
                start.alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
            )
            return F.when(conditions[kind](match), span) if kind in conditions else span

        spans = F.zip_with(
            kind, _match_ends(F.col("text"), patterns[kind], F.col(kind)), build_span
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def label_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(SECRET_KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    def extract_matches(kind: str) -> Column:
        # A cheap pre-filter on a necessary condition lets most texts skip the full regex.
        is_candidate = F.col("has_assignment" if kind == "assign" else "has_long_token")
        return F.when(
            is_candidate, F.regexp_extract_all("text", F.lit(patterns[kind]), 0)
        ).otherwise(F.array())

    df = with_columns_evaluated_once(
        stash_columns(docs, text=text_or_empty(text)),
        has_assignment=F.col("text").contains("=") | F.col("text").contains(":"),
        has_long_token=F.col("text").rlike(
            f"[{ALPHABET}]{{{min(min_length, _MIN_KNOWN_TOKEN_LENGTH)}}}"
        ),
    )
    df = with_columns_evaluated_once(
        df, **{kind: extract_matches(kind) for kind in SECRET_KINDS}
    )
    df = with_columns_evaluated_once(
        df,
        secrets=F.transform(
            F.sort_array(F.concat(*map(find_spans, SECRET_KINDS))), label_span
        ),
    )
    return restore_columns(df, docs, "secrets")


def _sample_texts(docs: DataFrame, text: str, sample_size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``sample_size`` distinct, untruncated texts."""
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    sampled_df = docs.select(text_or_empty(text).alias("text")).filter(
        hash_bucket < sample_size
    )
    return sampled_df.distinct().orderBy(F.xxhash64("text")).limit(sample_size)


def _transition_indices(token: Column) -> Column:
    """Return the model's lookup index for the transition into each character of the token."""

    def encode_transition(bigram: Column) -> Column:
        prev_code, next_code = (
            F.instr(F.lit(ALPHABET), F.substring(bigram, pos, 1)) for pos in (1, 2)
        )
        return prev_code * _NUM_CHAR_CODES + next_code

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(" "), token), F.lit("(?s)(?=(..))."), 1),
        encode_transition,
    )


def _match_ends(text: Column, pattern: str, matches: Column) -> Column:
    """Return each match's end offset, computed as the prefix sum of the match lengths and preceding gap lengths."""
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    # Doubling the offset computes the prefix sum in O(log n) passes; appending to a growing array would be quadratic.
    def apply_prefix_sum_step(sums: Column, exponent: Column) -> Column:
        return F.transform(
            sums,
            lambda x, i: x
            + F.zeroifnull(F.get(sums, i - F.pow(2, exponent).cast("int"))),
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(matches)).cast("int"))
    return F.when(
        F.size(matches) > 0,
        F.aggregate(exponents, segment_lengths, apply_prefix_sum_step),
    ).otherwise(F.array().cast("array<int>"))
