"""Metrics for how well public tokenizer vocabularies fit a text."""

from functools import cache
from unicodedata import name

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    as_list,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from closebook.llm.tokenizing import Tokens

# Entropy is computed over blocks of this many tokens, because whole-text entropy grows with length.
ENTROPY_BLOCK = 256


def measure_tokenizer_fit(
    tokens: Tokens, is_fallback: np.ndarray, word_chars: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute three tokenizer fit metrics per text. All are zero for a text without tokens."""
    divisor = np.maximum(tokens.counts, 1)
    return {
        "chars_per_token": word_chars / divisor,
        "fallback_share": row_sums(is_fallback.take(tokens.ids), tokens.bounds)
        / divisor,
        "token_entropy": token_entropy(tokens),
    }


def token_entropy(tokens: Tokens) -> np.ndarray:
    """Compute each text's mean per-block token entropy, normalized by the maximum possible.

    The last block is aligned to the end of the text and may overlap the previous one. A text
    shorter than `ENTROPY_BLOCK` is a single block.
    """
    n_blocks = -(-tokens.counts // ENTROPY_BLOCK)
    text_indices = element_row_indices(n_blocks)
    sizes = np.minimum(tokens.counts, ENTROPY_BLOCK)[text_indices]
    starts = tokens.bounds[text_indices] + ENTROPY_BLOCK * concat_ranges(0, n_blocks)
    starts = np.minimum(starts, tokens.bounds[text_indices + 1] - sizes)

    padded = np.pad(tokens.ids.astype(np.int32), (0, ENTROPY_BLOCK))
    blocks = np.lib.stride_tricks.sliding_window_view(padded, ENTROPY_BLOCK)[starts]
    # Pad short blocks with unique sentinel values, which contribute zero to the sums below.
    positions = np.arange(ENTROPY_BLOCK, dtype=np.int32)
    blocks = np.sort(np.where(positions < sizes[:, None], blocks, ~positions), axis=1)

    is_run_start = np.ones(blocks.shape, bool)
    is_run_start[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    counts = np.diff(np.flatnonzero(is_run_start), append=blocks.size)
    n_log_n = (positions + 1) * np.log2(positions + 1)
    sums = row_sums(
        n_log_n[counts - 1], lengths_to_offsets(is_run_start.sum(axis=1)), np.float64
    )
    entropies = 1 - sums / np.maximum(n_log_n[sizes - 1], 1)
    return row_sums(entropies, lengths_to_offsets(n_blocks), np.float64) / np.maximum(
        n_blocks, 1
    )


def detect_dominant_scripts(texts: pa.Array) -> list[str]:
    """Return each text's most frequent script, such as 'LATIN', or 'NONE' if it has no letters."""
    strings = as_list(texts)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    scripts = [_get_script(point) for point in unique_points.tolist()]
    script_names = ["NONE", *sorted(set(scripts) - {"NONE"})]
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint16)
    lookup[unique_points] = [script_names.index(script) for script in scripts]

    script_ids = lookup.take(code_points)
    offsets = lengths_to_offsets(np.array(list(map(len, strings))))
    letter_counts = np.zeros((len(script_names), len(strings)), np.int64)
    for script_id in range(1, len(script_names)):
        letter_counts[script_id] = row_sums(script_ids == script_id, offsets)
    return [script_names[script_id] for script_id in letter_counts.argmax(axis=0)]


@cache
def _get_script(point: int) -> str:
    """Return a letter's script (the first word of its Unicode name), or 'NONE' for a non-letter."""
    return name(chr(point), "NONE").split()[0] if chr(point).isalpha() else "NONE"
