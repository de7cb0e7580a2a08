"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how its other sixty are divided into equal slots, filled from
the least significant bit. A slot of all ones is an escape marker: the id is the next entry in a
separate array, so one outlier doesn't widen neighbouring slots. Each block of `BLOCK_IDS` ids
starts a new word and stores its offsets into both arrays, so blocks can be decoded independently.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from closebook.llm.arrays import concat_ranges

BLOCK_IDS = 1024

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

_SELECTOR_SHIFT = 60
_BLOCKS_IN_CACHE = 48
# Escape marker for each selector. Ids are 32-bit, so the widest slot uses only 32 of its bits.
_ESCAPE_MARKERS = np.array(
    [(1 << min(int(width), 32)) - 1 for width in WIDTHS], np.uint32
)
# Id count, word count, escape count and bytes per escape.
_HEADER = struct.Struct("<4Q")


@dataclass(frozen=True)
class PackedIds:
    """`count` packed ids. Block `b` starts at `word_offsets[b]` and `escape_offsets[b]`."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> "PackedIds":
        """Pack unsigned 32-bit ids."""
        escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
        starts, selectors = _choose_words(ids, 8 * escape_dtype.itemsize)
        used_slots = np.diff(starts, append=len(ids))
        markers = np.repeat(_ESCAPE_MARKERS[selectors], used_slots)
        escape_idx = np.flatnonzero((ids >= markers) & (markers > 0))
        slots = np.minimum(ids, markers).astype(np.uint64) << _slot_shifts(
            selectors, used_slots
        )
        words = np.bitwise_or.reduceat(slots, starts)
        words |= selectors.astype(np.uint64) << _SELECTOR_SHIFT
        block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
        offsets = np.searchsorted(starts, block_bounds), np.searchsorted(
            escape_idx, block_bounds
        )
        return cls(len(ids), *offsets, words, ids[escape_idx].astype(escape_dtype))

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids in `[start, end)`, unpacking only the blocks that contain them."""
        end = self.count if end is None else min(end, self.count)
        if start >= end:
            return np.empty(0, "<u4")
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        block_bounds = self.word_offsets[start_block : end_block + 1]
        words = self.words[block_bounds[0] : block_bounds[-1]]
        block_bounds = block_bounds - block_bounds[0]

        selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
        used_slots = SLOTS[selectors]
        block_sizes = np.minimum(
            self.count - np.arange(start_block, end_block) * BLOCK_IDS, BLOCK_IDS
        )
        # Only the last word of a block can have unused slots.
        used_slots[block_bounds[1:] - 1] -= (
            np.add.reduceat(used_slots, block_bounds[:-1]) - block_sizes
        )

        markers = np.repeat(_ESCAPE_MARKERS[selectors], used_slots)
        ids = (
            np.repeat(words, used_slots) >> _slot_shifts(selectors, used_slots)
        ).astype("<u4") & markers
        escapes = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        ids[(ids == markers) & (markers > 0)] = escapes
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]

    def to_bytes(self) -> bytes:
        """Serialise the header, offsets, words and escapes, little-endian and 8-byte aligned."""
        header = _HEADER.pack(
            self.count, len(self.words), len(self.escapes), self.escapes.itemsize
        )
        offsets = np.concatenate([self.word_offsets, self.escape_offsets]).astype("<u4")
        padding = bytes(-self.escapes.nbytes % 8)
        return b"".join(
            [header, offsets, self.words.astype("<u8"), self.escapes, padding]
        )

    @classmethod
    def from_bytes(cls, buffer: bytes | memoryview) -> "PackedIds":
        """Deserialise the output of `to_bytes`."""
        count, n_words, n_escapes, escape_bytes = _HEADER.unpack_from(buffer)
        n_offsets = -(-count // BLOCK_IDS) + 1
        offsets = np.frombuffer(buffer, "<u4", 2 * n_offsets, _HEADER.size)
        words = np.frombuffer(buffer, "<u8", n_words, _HEADER.size + offsets.nbytes)
        escapes_start = _HEADER.size + offsets.nbytes + words.nbytes
        escapes = np.frombuffer(buffer, f"<u{escape_bytes}", n_escapes, escapes_start)
        return cls(
            count, *offsets.astype(np.int64).reshape(2, n_offsets), words, escapes
        )


def _slot_shifts(selectors: np.ndarray, used_slots: np.ndarray) -> np.ndarray:
    """Return the bit offset of each used slot within its word."""
    return concat_ranges(0, used_slots).astype(np.uint8) * np.repeat(
        WIDTHS[selectors], used_slots
    )


def _choose_words(ids: np.ndarray, escape_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and selector of each packed word.

    Each word starts where the previous one ends, so the scan is sequential within a block and
    vectorised across blocks.
    """
    best_selectors = np.empty(len(ids), np.uint8)
    full_blocks_end = len(ids) - len(ids) % BLOCK_IDS
    chunk_bounds = sorted(
        {*range(0, len(ids), _BLOCKS_IN_CACHE * BLOCK_IDS), full_blocks_end, len(ids)}
    )
    for start, end in pairwise(chunk_bounds):
        blocks = ids[start:end].reshape(-1, min(BLOCK_IDS, end - start))
        best_selectors[start:end] = _choose_selectors(blocks, escape_bits).ravel()

    is_start = np.zeros(len(ids), bool)
    cursors = np.arange(0, len(ids), BLOCK_IDS)
    block_ends = np.minimum(cursors + BLOCK_IDS, len(ids))
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SLOTS[best_selectors.take(cursors)]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    starts = np.flatnonzero(is_start)
    return starts, best_selectors.take(starts).astype(np.intp)


def _choose_selectors(blocks: np.ndarray, escape_bits: int) -> np.ndarray:
    """Return the selector that minimises bits per id for a word starting at each position."""
    padded = np.pad(blocks, ((0, 0), (0, SLOTS[0])))
    length = blocks.shape[1]
    n_remaining = np.arange(length, 0, -1)
    # Pack the fixed-point cost into the bits above the selector, so the minimum also gives the argmin.
    min_cost = np.full(blocks.shape, np.iinfo(np.uint32).max, np.uint32)
    for selector, (slots, marker) in enumerate(
        zip(SLOTS.tolist(), _ESCAPE_MARKERS.tolist())
    ):
        overflows = _window_sums((padded >= max(marker, 1)).view(np.uint8), slots)[
            :, :length
        ]
        bit_cost = (4096 // np.minimum(slots, n_remaining) * len(SLOTS)).astype(
            np.uint32
        )
        overflow_cost = escape_bits * bit_cost if marker else np.uint32(1 << 23)
        np.minimum(
            min_cost,
            overflows * overflow_cost + (64 * bit_cost + selector),
            out=min_cost,
        )
    return min_cost & (len(SLOTS) - 1)


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window sums of size `width` along each row by recursive doubling."""
    if width == 1:
        return flags
    half_sums = _window_sums(flags, width // 2)
    sums = half_sums[:, : -(width // 2)] + half_sums[:, width // 2 :]
    return sums[:, :-1] + flags[:, width - 1 :] if width % 2 else sums
