"""Word, symbol and repetition counts that need no tokenizer vocabulary."""

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import as_list, to_binary_array, element_row_indices, row_sums
from closebook.llm.words import Words
from closebook.llm.workers import Columns

# Characters that are common in markup and spam, but rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def compute_surface_counts(
    texts: pa.Array, words: Words, word_ids: np.ndarray
) -> Columns:
    """Compute the `SCHEMA` columns from texts, their words and dictionary-encoded word ids."""
    raw_texts = as_list(texts.cast(pa.large_binary()))
    byte_offsets = words.offsets[words.bounds]
    continuation_counts = np.searchsorted(
        np.flatnonzero(words.data >> 6 == 0b10), byte_offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(byte_offsets - continuation_counts) - words.counts,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, raw_texts)),
        "n_repeat_words": _count_repeated_words(words, word_ids),
    }


def _count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count the words in n-grams that repeat within each text, including the first occurrence."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngrams = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    ngrams[:, -1] = element_row_indices(words.counts)[starts]
    for offset in range(REPEAT_WINDOW):
        ngrams[:, offset] = word_ids[starts + offset]
    ngram_keys = to_binary_array(
        ngrams.ravel(), np.arange(len(starts) + 1) * (REPEAT_WINDOW + 1)
    )
    ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()

    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.bounds)
