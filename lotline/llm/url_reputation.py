"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's prior is centred on
its suffix's rate, and the suffix's on the global rate. Prior strength at each level is estimated from the variance
between its members (empirical Bayes). Hosts with many labelled pages are thus scored mainly on their own data, while
those with few or none shrink towards their parent. A host is blocked only if its posterior lower bound is too high.

Pages are pre-aggregated per host before any shuffle, and reputations are joined back with a skew-safe lookup join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import restore_columns, stash_columns
from lotline.llm.line_rules import clean_lines
from lotline.llm.text import lower_ascii, normalized_words, text_or_empty
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize, materialize_with_stats

# Common multi-label public suffixes. Pass the full Public Suffix List if it is available.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.jp",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "github.io",
    "org.uk",
)
# URL keywords that indicate advertising, gambling, adult content or scams.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Minimum and maximum prior strength, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1000.0

_NON_CONTENT_MARKUP_PATTERN = (
    r"(?is)<(?:(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*>"


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if its posterior mean minus ``deviations`` standard deviations exceeds ``max_bad_rate``."""

    max_bad_rate: float = 0.5
    deviations: float = 1.645
    compound_suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def generate_weak_labels(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the ``url`` and a heuristic boolean ``bad`` label for each page of an unlabelled crawl.

    A page is bad if its URL contains a word from ``SPAM_WORDS`` or the line rules reject its visible text. If the HTML
    is null and the URL has no spam word, the label is null.
    """
    visible_text = F.regexp_replace(
        F.regexp_replace("html", _NON_CONTENT_MARKUP_PATTERN, ""),
        _BLOCK_TAG_PATTERN,
        "\n",
    )
    visible_text = F.replace(
        F.regexp_replace(visible_text, r"<[^<>]*>|&(?!amp;)#?\w+;", ""),
        F.lit("&amp;"),
        F.lit("&"),
    )
    cleaned_df = clean_lines(
        pages.select(url, html).toDF("url", "html").withColumn("text", visible_text)
    )
    has_spam_word = F.arrays_overlap(
        normalized_words(text_or_empty("url")), F.lit(list(SPAM_WORDS))
    )
    return cleaned_df.select(
        "url",
        (has_spam_word | F.when(F.isnotnull("html"), F.col("lost_too_much"))).alias(
            "bad"
        ),
    )


def compute_host_reputations(
    hosts: DataFrame, labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return one reputation row per ``host`` found in ``hosts`` or ``labels`` (``url``, ``bad``).

    Each row has the registered ``domain``, the page count ``n_labelled``, the posterior mean ``bad_rate`` and its lower
    bound ``bad_rate_bound``. Hosts that differ only in port, user name or trailing dot share a reputation, and URLs
    without a host count as one host. Null labels are ignored, and duplicate labels are all counted. If there are no
    labels, every rate is 0.5.
    """
    host_labels = labels.select(
        _extract_host(text_or_empty("url")).alias("host"), F.col("bad").cast("boolean")
    )
    pages = host_labels.unionByName(
        hosts.select(text_or_empty("host").alias("host")), allowMissingColumns=True
    )
    counts = pages.groupBy("host").agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    )
    counts = materialize(_with_host_hierarchy(counts, config.compound_suffixes))

    total_bad, total_pages = counts.agg(
        F.zeroifnull(F.sum("bad")), F.zeroifnull(F.sum("pages"))
    ).first()
    posterior = None
    for depth in range(len(_HOST_LEVELS)):
        level_counts = counts.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if posterior is None:
            level_counts = level_counts.withColumn(
                "prior", F.lit((total_bad + 1) / (total_pages + 2))
            )
        else:
            parent_rates = posterior.table.select(
                *_HOST_LEVELS[:depth], F.col("bad_rate").alias("prior")
            )
            level_counts = lookup_join(
                level_counts, posterior.reshaped(parent_rates), _HOST_LEVELS[:depth]
            )
        posterior = materialize_with_stats(
            _with_posterior(level_counts, config.deviations)
        )

    reputations = lookup_join(
        counts.select("host", *_HOST_LEVELS), posterior, _HOST_LEVELS
    )
    return reputations.select(
        "host",
        "domain",
        F.col("pages").alias("n_labelled"),
        "bad_rate",
        "bad_rate_bound",
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and the :func:`compute_host_reputations` columns.

    The longest matching rule applies, with ties going to the first. If none matches, host reputation sets the verdict.
    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows get the same verdict, empty input
    returns no rows, and output columns replace input columns of the same name.
    """
    path = F.regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)
    working_df = stash_columns(pages, host=_extract_host(text_or_empty(url)), path=path)
    reputations = compute_host_reputations(working_df, labels, config)

    def apply_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    reputation_verdict = F.when(
        F.col("bad_rate_bound") > config.max_bad_rate, "block"
    ).otherwise("allow")
    decision = F.coalesce(
        *map(apply_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))),
        F.struct(
            F.lit(None).cast("string").alias("rule"),
            reputation_verdict.alias("verdict"),
        ),
    )
    classified_df = lookup_join(working_df, reputations, "host").withColumns(
        {"rule": decision.rule, "verdict": decision.verdict}
    )
    return restore_columns(
        classified_df,
        pages,
        "host",
        "path",
        "rule",
        "verdict",
        *reputations.columns[1:],
    )


def _extract_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1))


def _with_host_hierarchy(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the ``site`` (the bare host name), its registered ``domain`` and its public ``suffix``."""

    def last_labels(count: int) -> Column:
        return F.substring_index("site", ".", -count)

    # Treat an IP address as its own domain, since its trailing octets do not identify the owner.
    is_ip_address = F.col("site").rlike(r"^(\[.*\]|[0-9.]+)$")
    suffix_lengths = sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    )

    def extract_suffix(extra_labels: int) -> Column:
        matches = (
            F.when(
                last_labels(n).isin(*compound_suffixes), last_labels(n + extra_labels)
            )
            for n in suffix_lengths
        )
        return F.coalesce(*matches, last_labels(1 + extra_labels))

    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site")).otherwise(extract_suffix(1)),
            "suffix": F.when(is_ip_address, "").otherwise(extract_suffix(0)),
        }
    )


def _with_posterior(level_counts: DataFrame, z_score: float) -> DataFrame:
    """Add the posterior mean and lower bound, shrinking each row's ``bad / pages`` rate towards its ``prior``."""
    pages, prior = F.col("pages"), F.col("prior")
    # Method of moments: a row's squared standardised deviation has expectation 1/n + (1 - 1/n) / (strength + 1).
    excess_variance = (
        F.try_divide((F.col("bad") / pages - prior) ** 2, prior * (1 - prior))
        - 1 / pages
    )
    correlation = (
        level_counts.filter(pages > 1)
        .agg(F.sum(excess_variance) / F.sum(1 - 1 / pages))
        .first()[0]
    )
    if correlation is None:
        strength = _WEAKEST_PRIOR
    else:
        strength = max(
            _WEAKEST_PRIOR, 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1
        )

    mean = (F.col("bad") + strength * prior) / (pages + strength)
    lower_bound = mean - z_score * F.sqrt(mean * (1 - mean) / (pages + strength + 1))
    return level_counts.withColumns(
        {"bad_rate": mean, "bad_rate_bound": F.greatest(lower_bound, F.lit(0))}
    )
