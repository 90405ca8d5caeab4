"""Plain Python reference implementations of the corpus reports, written directly from their definitions."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

import xxhash

from tests.brute_force import components


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(n))))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def text_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = ngrams(words, min(3, len(words)))
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * hash_bits[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    distinct = set(fingerprints)
    edges = [
        (a, b)
        for a, b in combinations(distinct, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return [set(group) for group in components([*edges, *zip(distinct, distinct)])]


def min_near_duplicate_ids(fingerprints: dict[int, int]) -> dict[int, int]:
    min_ids = {}
    for group in hamming_groups(list(fingerprints.values()), 3):
        ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        min_ids.update(dict.fromkeys(ids, min(ids)))
    return min_ids


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def url_parts(url: str | None, rules) -> tuple:
    """Return the host, the path, and the longest matching rule with its verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def license_mentions(text: str | None, labels_by_phrase: dict[str, str]) -> tuple:
    words = normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in labels_by_phrase.items()
        for start, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total word count by cycling weights 5, 2, 1, capping each source at twice its size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    remaining_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        allocations = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
        for source, target in allocations.items():
            targets[source] = float(target)
            remaining_budget -= target
            del weights[source]
    return targets


def benchmark_windows(items: list[dict]) -> dict[int, dict]:
    """Build an inverted index from n-gram windows to benchmark item ids, grouped by window length."""
    windows = defaultdict(lambda: defaultdict(set))
    for item in items:
        words = normalized_words(item["text"])
        for window in ngrams(words, min(13, len(words))):
            windows[len(window)][window].add(str(item["item_id"]))
    return windows


def contamination(text: str | None, windows: dict[int, dict]) -> tuple:
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for length, ids_by_window in windows.items():
        for start, window in enumerate(ngrams(words, length)):
            if window in ids_by_window:
                hit_positions.update(range(start, start + length))
                item_ids |= ids_by_window[window]
    return (
        len(words),
        len(hit_positions),
        len(item_ids),
        sha256(",".join(sorted(item_ids))),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )
