"""Compute exact token counts with a map-side, two-tier cache.

A tokenizer splits text into pre-tokens (roughly words) and encodes each independently, so their token counts add up
to the text's. Counts for frequent pre-tokens are broadcast in a small hash table. Misses are encoded by the tokenizer
and stored in a bounded cache on the Python worker. Pre-tokens are never shuffled, and the contents of the two tiers
affect only performance, never the counts.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from lotline.llm.frames import restore_columns, stash_columns, pickle_module_by_value
from lotline.llm.text import text_or_empty

pickle_module_by_value(__name__)

# Pre-tokenization pattern used by byte-level tokenizers.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern for ASCII text, which the standard library matches in half the time.
_ASCII_PATTERN = r"""(?a) ?[a-zA-Z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sa-zA-Z0-9]+|\s+(?!\S)|\s+"""
# SentencePiece replaces spaces with this marker. A pre-token is a word with its leading spaces.
_SPACE_MARK = "▁"
_MARKED_WORD_PATTERN = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*|[^{_SPACE_MARK}]+")
# Serialised protobuf for a normaliser with no character map, no dummy prefix and no trimming. Appending it to a
# SentencePiece model overrides the model's own normaliser.
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")
# Longer pre-tokens bypass the cache, so that the entry limit also bounds memory use.
_MAX_CACHED_PRETOKEN_LENGTH = 48


def precompute_token_counts(
    tokenizer_path: str, entries: int = 100_000
) -> dict[str, int]:
    """Build the first cache tier: token counts for at most ``entries`` frequent pre-tokens.

    No corpus scan is needed, because a vocabulary lists the most common strings of its languages by descending
    frequency. Each is included as is and in title case, with and without its leading space. Pre-tokens that are
    frequent only in a specific corpus are soon cached in the second tier.
    """
    encoder = _create_encoder(_read_tokenizer_definition(tokenizer_path))
    token_counts = {}
    for token in encoder.vocabulary():
        for variant in dict.fromkeys(
            [token, token.title(), token.strip(), token.strip().title()]
        ):
            for pre_token in encoder.pre_tokens(variant):
                if len(token_counts) == entries:
                    return token_counts
                if (
                    pre_token not in token_counts
                    and len(pre_token) <= _MAX_CACHED_PRETOKEN_LENGTH
                ):
                    token_counts[pre_token] = encoder.length(pre_token)
    return token_counts


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    frequent: Mapping[str, int] | None = None,
    cache_entries: int = 400_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text; both are 0 for null or empty text.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file, needed only on the
    driver. No special tokens, padding or truncation are applied. As in those libraries, a special token's string is
    one token for ``tokenizers`` and ordinary text for SentencePiece. ``frequent`` is the first cache tier, defaulting
    to :func:`precompute_token_counts`, and ``cache_entries`` limits the second tier on each worker.

    Duplicate rows get the same counts, empty input returns no rows, and existing columns of either name are replaced.
    """
    definition = _read_tokenizer_definition(tokenizer_path)
    table = (
        precompute_token_counts(tokenizer_path) if frequent is None else dict(frequent)
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": table}
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        # Workers reuse a broadcast value across tasks, so the cache attached here is reused too.
        state = broadcast_state.value
        if "lengths" not in state:
            state["encoder"] = _create_encoder(state["definition"])
            state["lengths"] = _TwoTierCache(
                state["table"], state["encoder"].length, cache_entries
            )
        get_count = state["lengths"].__getitem__
        pre_tokenize = state["encoder"].pre_tokens
        return pa.array(
            [sum(map(get_count, pre_tokenize(value.as_py()))) for value in texts],
            pa.int64(),
        )

    working_df = stash_columns(docs, text=text_or_empty(text))
    return restore_columns(
        working_df,
        docs,
        n_bytes=F.octet_length("text").cast("long"),
        n_tokens=token_count("text"),
    )


def _read_tokenizer_definition(path: str) -> str | bytes:
    if path.endswith(".json"):
        return _read_tokenizer_json(path)
    if path.endswith(".model"):
        return _read_sentencepiece_model(path)
    raise ValueError(
        f"Expected a .json file of the tokenizers library or a .model file of SentencePiece, not {path}"
    )


def _create_encoder(definition: str | bytes) -> "_JsonEncoder | _PieceEncoder":
    return (
        _JsonEncoder(definition)
        if isinstance(definition, str)
        else _SentencePieceEncoder(definition)
    )


def _read_sentencepiece_model(path: str) -> bytes:
    definition = Path(path).read_bytes()
    if any(
        " " in token.lstrip(" ")
        for token in _SentencePieceEncoder(definition).vocabulary()
    ):
        raise ValueError(f"{path} has tokens that reach from one word into the next")
    return definition


def _read_tokenizer_json(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    parsed = json.loads(definition)
    context_flags = [
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if parsed["normalizer"] else []),
    ]
    if parsed["model"].get("dropout") or any(
        token[flag] for token in parsed["added_tokens"] for flag in context_flags
    ):
        raise ValueError(f"{path} does not always encode a pre-token in the same way")
    return definition


class _TwoTierCache(dict):
    """Token count lookup that checks the broadcast table, then falls back to an LRU cache and the tokenizer."""

    def __init__(
        self, table: Mapping[str, int], encode: Callable[[str], int], cache_entries: int
    ):
        self.update(table)
        self.encode = encode
        self.cached = lru_cache(cache_entries)(encode)

    def __missing__(self, pre_token: str) -> int:
        return (
            self.cached(pre_token)
            if len(pre_token) <= _MAX_CACHED_PRETOKEN_LENGTH
            else self.encode(pre_token)
        )


class _SentencePieceEncoder:
    """SentencePiece adapter that separates normalisation and pre-tokenization from encoding."""

    def __init__(self, definition: bytes):
        self.normalizer = SentencePieceProcessor(model_proto=definition)
        self.model = SentencePieceProcessor(model_proto=definition + _NO_NORMALIZER)

    def vocabulary(self) -> Iterator[str]:
        return (
            self.model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(self.model.vocab_size())
        )

    def pre_tokens(self, text: str) -> list[str]:
        return _MARKED_WORD_PATTERN.findall(self.normalizer.normalize(text))

    def length(self, pre_token: str) -> int:
        return len(self.model.encode(pre_token))


class _JsonEncoder:
    """Adapter for a ``tokenizers`` definition that separates pre-tokenization from encoding."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.specials = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.is_byte_level = (
            isinstance(self.splitter, pre_tokenizers.ByteLevel)
            and self.splitter.use_regex
            and not self.splitter.add_prefix_space
        )
        self.pattern = regex.compile(_BYTE_LEVEL_PATTERN)
        self.ascii_pattern = re.compile(_ASCII_PATTERN)
        self.to_bytes = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.splits_alike = cache(self._splits_alike)

    def vocabulary(self) -> Iterator[str]:
        return (
            self.tokenizer.decode([token_id])
            for token_id in range(self.tokenizer.get_vocab_size())
        )

    def pre_tokens(self, text: str) -> list[str]:
        parts = self.special_pattern.split(text)
        pre_tokens = parts[1::2]
        for part in filter(None, parts[::2]):
            pre_tokens += self._split(
                part if self.normalizer is None else self.normalizer.normalize_str(part)
            )
        return pre_tokens

    def length(self, pre_token: str) -> int:
        if pre_token in self.specials:
            return 1
        return len(
            self.model.tokenize(
                self.to_bytes.pre_tokenize_str(pre_token)[0][0]
                if self.is_byte_level
                else pre_token
            )
        )

    def _split(self, text: str) -> list[str]:
        if self.is_byte_level and text.isascii():
            return self.ascii_pattern.findall(text)
        if self.is_byte_level and all(map(self.splits_alike, set(text))):
            return self.pattern.findall(text)
        return self._split_slowly(text)

    def _split_slowly(self, text: str) -> list[str]:
        if self.splitter is None:
            return [text]
        splits = self.splitter.pre_tokenize_str(text)
        return [
            text[start:end] if self.is_byte_level else pre_token
            for pre_token, (start, end) in splits
        ]

    def _splits_alike(self, character: str) -> bool:
        """Check once per character that the fast regex and the tokenizer agree; their Unicode versions may differ."""
        probe = character.join(["a", "1", "!", "\n\n", "a"])
        return self.pattern.findall(probe) == self._split_slowly(probe)
