"""Tokenisation with public vocabularies, caching token ids to avoid re-encoding repeated words."""

import base64
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from closebook.llm.arrays import (
    as_list,
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    splitmix64,
)
from closebook.llm.words import SPACE, sliding_uint64

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each cache entry fills one 64-byte CPU cache line.
_SLOT_BYTES = 24
_SLOT_IDS = 9
_SLOT_DTYPE = np.dtype(
    [
        ("key", "u8", _SLOT_BYTES // 8),
        ("count", "i4"),
        ("ids", TOKEN_ID_DTYPE, _SLOT_IDS),
    ]
)

# Batch parts by joining them with a Unicode noncharacter, which halves the tokenizer's cost per part.
_PARTS_PER_CALL = 256
_PART_SEPARATOR = "\uffff"

# Pre-tokenisation regex that byte-level BPE applies before merging.
_BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Lookup tables for UTF-8 byte classes. Non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_SPLIT_PUNCTUATION = np.isin(_BYTES, list(b'!"#$%&()*,-.'))
_IS_VISIBLE_ASCII = (_BYTES > SPACE) & (_BYTES < 0x7F)
_IS_WORD_START = _IS_LETTER | (_BYTES > 0xC2) & ~np.isin(_BYTES, (0xE1, 0xE2, 0xE3))

_PROBE_TEXT = ' It\'s one,  two.\n\nNew York\t 12 345 é\u00a0 à  ß 字\u3000 字 "so-so" f(x)!\r\n x \n'


def vocabulary_path(name: str, vocab_dir: str | None = None) -> str:
    """Return a vocabulary's path in `vocab_dir` (default `$TOKENIZER_DIR`). Executors open this path."""
    vocab_dir = vocab_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError("Name the folder of vocabularies, or set TOKENIZER_DIR")
    return os.path.join(vocab_dir, name)


@dataclass(frozen=True)
class Tokens:
    """Token ids for a batch of strings; string `i` maps to `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[list[int]]) -> "Tokens":
        """Build from one list of token ids per string."""
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE, counts.sum()),
            lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The token count of each string."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the token sequences at `indices`, in that order."""
        return self.from_binary(to_binary_array(self.ids, self.bounds).take(indices))

    def joined(self, bounds: np.ndarray) -> "Tokens":
        """Concatenate the token sequences between each pair of consecutive `bounds`."""
        return Tokens(self.ids, self.bounds[bounds])

    def ended_by(self, end_id: int) -> "Tokens":
        """Return a copy with `end_id` appended to each token sequence."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))

    @classmethod
    def from_binary(cls, rows: pa.Array) -> "Tokens":
        """Build from a binary array containing each string's raw token ids."""
        data, offsets = get_string_buffers(rows)
        return cls(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)


Encode = Callable[[list[str]], Tokens]


class WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words.

    Each slot stores the word's exact bytes, so hash collisions never cause false hits. A new
    word evicts the existing entry in its slot.
    """

    def __init__(self, encode: Encode, slots: int):
        self._encode = encode
        self._table = np.zeros(slots, _SLOT_DTYPE)

    def tokens_of(self, distinct_words: pa.Array) -> Tokens:
        """Return the token ids of each word, tokenising only cache misses."""
        keys, is_short = _build_cache_keys(distinct_words)
        hashes = reduce(
            lambda acc, key_part: splitmix64(acc + key_part), keys.T, np.uint64(0)
        )
        slots = (hashes % len(self._table)).astype(np.intp)
        cached = self._table.take(slots)
        misses = np.flatnonzero((cached["key"] != keys).any(axis=1) | ~is_short)
        encoded = self._encode(as_list(distinct_words.take(misses)))

        cacheable = np.flatnonzero(is_short[misses] & (encoded.counts <= _SLOT_IDS))
        entries = np.zeros(len(cacheable), _SLOT_DTYPE)
        entries["key"], entries["count"] = (
            keys[misses[cacheable]],
            encoded.counts[cacheable],
        )
        entries["ids"][_used_ids_mask(entries)] = encoded.take(cacheable).ids
        self._table[slots[misses[cacheable]]] = entries

        cached["count"][misses] = 0
        ids = np.concatenate([cached["ids"][_used_ids_mask(cached)], encoded.ids])
        order = np.arange(len(cached))
        order[misses] = len(cached) + np.arange(len(misses))
        return Tokens(
            ids, lengths_to_offsets(np.concatenate([cached["count"], encoded.counts]))
        ).take(order)


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width keys padded with 0xFF (invalid in UTF-8) and a mask of the words that fit."""
    data, offsets = get_string_buffers(words)
    starts = np.minimum(
        offsets[:-1, None] + np.arange(0, _SLOT_BYTES, 8), offsets[1:, None]
    )
    used_bits = 8 * np.minimum(offsets[1:, None] - starts, 8).astype(np.uint64)
    return (
        sliding_uint64(data)[starts] | ~np.uint64(0) << used_bits,
        np.diff(offsets) < _SLOT_BYTES,
    )


def _used_ids_mask(entries: np.ndarray) -> np.ndarray:
    return np.arange(_SLOT_IDS) < entries["count"][:, None]


class TextEncoder:
    """Encodes texts with a `tokenizers` file, without adding special tokens.

    Texts are split where a word meets whitespace or punctuation, and the parts are looked up in a
    `WordCache`. This is exact for tokenizers that split at the same boundaries, such as byte-level
    and word-level BPE. Falls back to encoding whole texts if the results differ on a probe text.
    """

    def __init__(self, path: str, remembered_words: int = 1_200_000):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._path = path
        self._separating = _load_tokenizer(path)
        self._separating.add_special_tokens([_PART_SEPARATOR])
        self._memory = WordCache(self._encode_parts, remembered_words)
        probe_tokens = self._cut_and_encode(pa.array([_PROBE_TEXT]))
        self.cuts_texts = np.array_equal(
            probe_tokens.ids, _encode(self._separating, [_PROBE_TEXT]).ids
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids of each text."""
        if self.cuts_texts:
            return self._cut_and_encode(texts)
        return _encode(self._plain, as_list(texts))

    @cached_property
    def _plain(self) -> tokenizers.Tokenizer:
        return _load_tokenizer(self._path)

    def _cut_and_encode(self, texts: pa.Array) -> Tokens:
        data, offsets = get_string_buffers(texts)
        candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
        before = data[candidates - 1]
        current = data[candidates]
        after = data[candidates + 1]
        ends_word = (
            _IS_SPACE[current] & _IS_VISIBLE_ASCII[before]
            | _IS_SPLIT_PUNCTUATION[current] & _IS_LETTER[before]
        )
        starts_word = (current == SPACE) & _IS_WORD_START[after]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[ends_word | starts_word]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        tokens = self._memory.tokens_of(parts.dictionary).take(parts.indices.to_numpy())
        return tokens.joined(np.searchsorted(boundaries, offsets))

    def _encode_parts(self, parts: list[str]) -> Tokens:
        starts = range(0, len(parts), _PARTS_PER_CALL)
        batches = [
            _PART_SEPARATOR.join([*parts[i : i + _PARTS_PER_CALL], ""]) for i in starts
        ]
        ids = _encode(self._separating, batches).ids
        is_separator = ids == self._separating.token_to_id(_PART_SEPARATOR)
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(parts):
            # The input contains the separator, so encode each part individually.
            return _encode(self._plain, parts)
        return Tokens(ids[~is_separator], np.append(0, ends - np.arange(len(ends))))


class WordEncoder:
    """Tokenises words as if preceded by a space, using a `.model` or `.tiktoken` file.

    `is_fallback` is indexed by token id and flags tokens that are raw bytes, not whole characters.
    """

    def __init__(self, path: str, remembered_words: int = 300_000):
        load = _load_sentencepiece if path.endswith(".model") else _load_tiktoken
        encode, self.is_fallback = load(path)
        self._memory = WordCache(encode, remembered_words)

    def encode(self, distinct_words: pa.Array) -> Tokens:
        """Return the token ids of each word."""
        return self._memory.tokens_of(distinct_words)


def _load_tokenizer(path: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> Tokens:
    # Encode one text at a time to limit memory: an encoding takes over 100 bytes per token.
    return Tokens.of(
        [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
    )


def _load_sentencepiece(path: str) -> tuple[Encode, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_fallback = [
        model.is_byte(token) or model.is_unknown(token) for token in range(len(model))
    ]
    return lambda words: Tokens.of(model.encode(words, num_threads=1)), np.array(
        is_fallback
    )


def _load_tiktoken(path: str) -> tuple[Encode, np.ndarray]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        Path(path).stem,
        pat_str=_BYTE_BPE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    is_fallback = np.zeros(model.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: Tokens.of([model.encode_ordinary(f" {w}") for w in words]),
        is_fallback,
    )
