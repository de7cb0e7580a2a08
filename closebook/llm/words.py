"""Vectorized word tokenization for batches of texts, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    splitmix64,
    concat_ranges,
)

SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    return bytes(SPACE if chr(byte) in separators else byte for byte in range(256))


# Translation tables for `bytes.translate` that map every word separator to a space.
# Lowercasing only affects A-Z, and non-ASCII characters are never treated as separators.
NON_SPACE = _build_translation_table(string.whitespace)
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
).lower()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts stored as UTF-8 bytes, with one space after each word.

    Word `i`, including its trailing space, is `data[offsets[i]:offsets[i + 1]]`. Text `j` spans
    the word indices from `bounds[j]` (inclusive) to `bounds[j + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize `texts` into words. The array must not contain nulls."""
        raw_bytes, text_offsets = get_string_buffers(texts)
        terminated = np.insert(raw_bytes, text_offsets[1:], SPACE)
        normalized = np.frombuffer(
            terminated.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = normalized[keep_mask]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            offsets,
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def part(self, word_slice: slice) -> "Words":
        """Return a contiguous slice of words as a single text."""
        offsets = self.offsets[word_slice.start : word_slice.stop + 1]
        data = self.data[offsets[0] : offsets[-1]]
        return Words(data, offsets - offsets[0], np.array([0, len(offsets) - 1]))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words into indices and a vocabulary without trailing spaces."""
        dictionary_array = to_binary_array(self.data, self.offsets).dictionary_encode()
        vocabulary = pc.ascii_rtrim(
            dictionary_array.dictionary.view(pa.large_string()), " "
        )
        return dictionary_array.indices.to_numpy(), vocabulary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each range [start, end). Ranges must be non-empty."""
        data = self.data.tobytes()
        spans = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return [data[start:stop] for start, stop in spans]

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes."""
        lengths = (np.diff(self.offsets) - 1).astype(np.uint64)
        capped_lengths = np.minimum(lengths, 8)
        shift_bits = 64 - 8 * capped_lengths
        byte_windows = sliding_uint64(self.data)
        prefixes = byte_windows[self.offsets[:-1]] << shift_bits
        suffixes = (
            byte_windows[self.offsets[1:] - 1 - capped_lengths.astype(np.int64)]
            << shift_bits
        )
        return splitmix64(splitmix64(prefixes + lengths) + suffixes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the shingle of `width` words at each start index."""
    hashes = word_hashes[starts]
    for offset in range(1, width):
        hashes = splitmix64(hashes) + word_hashes[starts + offset]
    return hashes
