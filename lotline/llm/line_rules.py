"""Line-level quality filtering.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are removed, and documents
that lose too much text are rejected. This keeps a good article that has a menu and footer but drops a page made up of
menus (Raffel et al., 2020; Penedo et al., 2023). All transformations are row-level, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import any_of
from lotline.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from lotline.llm.text import WORD_PATTERN, split_on_whitespace, text_or_empty

LINE_FAILURE_REASONS = ("boilerplate", "navigation", "punctuation")

# Common web page boilerplate phrases, in lowercase.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]|:\s*$"""
_NOISE_PATTERN = r"[#*$%&<>~^]+|[!?]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›]| [>»/] "
# Pre-filter: most lines have no noise or separator characters and can skip both regex counts.
_NOISE_OR_SEPARATOR_PATTERN = r"[#*$%&<>~^!?|·»/•›]"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails the *navigation* rule if separators split it into three or more items averaging at most
    ``menu_item_words`` words. It fails the *boilerplate* rule if it contains one of ``boilerplate_phrases`` and has at
    most ``boilerplate_length`` characters. It fails the *punctuation* rule if it has no sentence terminator, or if it
    has multiple runs of symbols or repeated punctuation at a rate above ``max_noise_per_word``.

    A document is rejected if failing lines account for more than ``max_lost_percent`` of its characters. The raw text
    must also have at least ``min_words`` words, with at most ``max_repeated_percent`` of them in repeated trigrams.
    """

    menu_item_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_length: int = 160
    max_noise_per_word: float = 0.3
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeated_percent: int = 50


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Apply only the line-level rules.

    Adds ``clean_text``, the number of lines removed per failure reason (``n_navigation_lines`` etc., counting each line
    under the first rule it fails), ``lost_share`` (the fraction of non-newline characters removed) and
    ``lost_too_much``. Blank lines are preserved, so text with no failing lines is returned unchanged. Null text is
    treated as empty, with nothing removed.
    """
    df, output_cols = _apply_line_rules(
        stash_columns(docs, text=text_or_empty(text)), rules
    )
    return restore_columns(df, docs, **output_cols)


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the :func:`clean_lines` columns, statistics on the raw text, and the ``kept`` flag.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    ``base_failed`` flags documents that are too short or too repetitive; null and empty texts count as too short.

    Each row is evaluated independently on its full text in O(n log n) time, so duplicate rows get identical results.
    Documents exactly at a threshold pass. Empty input returns no rows, and output columns overwrite input columns of
    the same name.
    """
    df, output_cols = _apply_quality_rules(
        stash_columns(docs, text=text_or_empty(text)), rules
    )
    return restore_columns(df, docs, **output_cols)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with cleaned text and no other columns changed or added."""
    df, output_cols = _apply_quality_rules(
        stash_columns(docs, text=text_or_empty(text)), rules
    )
    return restore_columns(
        df.filter(output_cols["kept"]), docs, **{text: output_cols["clean_text"]}
    )


def _apply_quality_rules(
    df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[str, Column]]:
    df, line_rule_cols = _apply_line_rules(df, rules)
    df = with_columns_evaluated_once(
        df,
        words=split_on_whitespace(F.col("text")),
        worded_lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    df = with_columns_evaluated_once(df, hashed=_hash_trigrams(F.col("words")))
    df = with_columns_evaluated_once(
        df, passages=_find_candidate_trigrams(F.col("words"), F.col("hashed"))
    )
    statistics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": F.size("worded_lines")
        - F.size(F.array_distinct("worded_lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("passages")),
    }
    df = with_columns_evaluated_once(
        df, **{name: value.cast("long") for name, value in statistics.items()}
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    is_valid = ~base_failed & ~line_rule_cols["lost_too_much"]
    return df, {
        **{name: F.col(name) for name in statistics},
        "base_failed": base_failed,
        "kept": is_valid,
        **line_rule_cols,
    }


def _apply_line_rules(
    df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[str, Column]]:
    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("line"), _fault(line, rules).alias("fault"))

    def filter_lines(reason: str | None) -> Column:
        return F.filter("lines", lambda entry: entry.fault.eqNullSafe(reason))["line"]

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines, "")).cast("long")

    df = with_columns_evaluated_once(
        df, lines=F.transform(F.split("text", "\n"), classify_line)
    )
    df = with_columns_evaluated_once(
        df,
        before=count_chars(F.col("lines.line")),
        after=count_chars(filter_lines(None)),
    )
    removed_chars = F.col("before") - F.col("after")
    return df, {
        "clean_text": F.array_join(filter_lines(None), "\n"),
        **{
            f"n_{reason}_lines": F.size(filter_lines(reason)).cast("long")
            for reason in LINE_FAILURE_REASONS
        },
        "lost_share": removed_chars / F.greatest("before", F.lit(1)),
        "lost_too_much": 100 * removed_chars > rules.max_lost_percent * F.col("before"),
    }


def _fault(line: Column, rules: QualityRules) -> Column:
    def has_boilerplate_phrase(lowercase_line: Column) -> Column:
        return any_of(map(lowercase_line.contains, rules.boilerplate_phrases))

    word_count = F.size(split_on_whitespace(line))
    # A menu of n items has n - 1 separators, which are usually surrounded by whitespace and so count as words.
    min_separators = F.greatest(
        F.lit(2), (word_count - rules.menu_item_words) / (rules.menu_item_words + 1)
    )
    is_menu = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) >= min_separators
    is_noisy = F.regexp_count(line, F.lit(_NOISE_PATTERN)) > F.greatest(
        F.lit(1), word_count * rules.max_noise_per_word
    )
    is_boilerplate = (F.length(line) <= rules.boilerplate_length) & F.exists(
        F.array(F.lower(line)), has_boilerplate_phrase
    )
    is_unterminated = (
        ~line.endswith(".")
        & line.rlike(WORD_PATTERN)
        & ~line.rlike(_SENTENCE_END_PATTERN)
    )
    return F.coalesce(
        F.when(is_boilerplate, "boilerplate"),
        F.when(
            line.rlike(_NOISE_OR_SEPARATOR_PATTERN),
            F.when(is_menu, "navigation").when(is_noisy, "punctuation"),
        ),
        F.when(is_unterminated, "punctuation"),
    )


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array of word trigrams, each packed into a long for fast sorting.

    The high 32 bits hold the trigram's hash and the low 32 bits hold its position.
    """

    def pack_trigram(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(start)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_trigram))


def _find_candidate_trigrams(words: Column, packed_trigrams: Column) -> Column:
    """Return the few trigrams that share a hash with another, expanded to text and sorted for exact comparison."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return F.struct(trigram.alias("words"), start.alias("start"))

    return F.sort_array(
        F.transform(
            _find_adjacent_duplicates(
                packed_trigrams, lambda packed: F.shiftright(packed, 32)
            ),
            unpack_trigram,
        )
    )


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        ),
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def get_word_positions(trigram: Column) -> Column:
        return F.sequence(trigram.start, trigram.start + (_REPEAT_WINDOW - 1))

    repeated_trigrams = _find_adjacent_duplicates(
        trigrams, lambda trigram: trigram.words
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(repeated_trigrams, get_word_positions)))
    )
