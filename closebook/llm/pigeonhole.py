"""An exact Hamming-distance self-join of 64-bit codes using the general pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i >= -1, so that the t_i + 1 sum to
d + 1. Two codes at most d bits apart are then within t_i of each other in some part i. The
thresholds need not be equal, so they are chosen per code to minimize the estimated number of
candidates (Qin et al., "GPH: Similarity search in Hamming space", 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import chunk_by_weight, concat_ranges
from closebook.llm.components import contract_local_components
from closebook.llm.workers import Batches, Columns, map_batches, sum_over_tasks
from closebook.operators.lookup import Lookup

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
# Cost estimates use the sizes of this many of the largest buckets and assume the rest are average.
_ESTIMATED_BUCKETS = 1024
_BATCH_PAIRS = 1 << 18


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges (`node`, `other`) that connect all codes within `max_distance` bits.

    `codes` has one column of distinct, non-null 64-bit integers. Every candidate is verified, but
    each task emits only a spanning forest of its matches, which preserves the connected components.
    A bucket of more than `tile_size` codes is split into a grid of tiles spread across tasks.

    `n_parts` defaults to the value with the lowest expected cost: short parts need few probes, and
    long ones keep buckets small with billions of codes. It does not affect the result.
    """
    if (
        not 0 <= max_distance < BITS // 2
        or n_parts is not None
        and not 2 <= n_parts <= BITS
    ):
        raise ValueError("Need a distance below 32 bits, and from 2 to 64 parts")
    codes = codes.toDF("code")
    n_codes, correlation = bit_correlation(codes)
    masks = group_correlated_bits(
        correlation, n_parts or choose_part_count(n_codes, max_distance)
    )

    entries = codes.select("code", F.inline(_bucket_keys(masks)))
    bucket_sizes = entries.groupBy("part", "bits").count()
    hot_buckets = Lookup(
        bucket_sizes.filter(F.col("count") > min(tile_size, _PROBE_COST)),
        ["part", "bits"],
    )
    largest_buckets = hot_buckets.table.orderBy(F.desc("count"), "part", "bits").limit(
        _ESTIMATED_BUCKETS
    )
    bucket_stats = np.array(largest_buckets.collect(), np.int64).reshape(-1, 3)
    planner = ProbePlanner(masks, max_distance, n_codes, bucket_stats)

    probes = map_batches(codes, planner.probes, "code bigint, part int, bits bigint")
    entries_and_probes = entries.withColumn("is_probe", F.lit(False)).union(
        probes.withColumn("is_probe", F.lit(True))
    )
    tiled = _assign_tiles(hot_buckets.join(entries_and_probes), tile_size)
    ordered = tiled.repartition("tile").sortWithinPartitions("tile", "is_probe")
    return map_batches(
        ordered,
        partial(_verify_candidates, max_distance=max_distance),
        "node bigint, other bigint",
    )


def bit_correlation(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the pairwise correlation matrix of their bits."""

    def compute_moments(batches: Batches) -> np.ndarray:
        products = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch[0].to_numpy().view(np.uint8), bitorder="little")
            augmented = np.column_stack([bits.reshape(-1, BITS), np.ones(len(batch))])
            products += augmented.T @ augmented
        return products

    products = sum_over_tasks(codes, compute_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    n_codes = int(products[-1, -1])
    products /= max(n_codes, 1)
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return n_codes, covariance / np.outer(stddev, stddev)


def group_correlated_bits(correlation: np.ndarray, n_parts: int) -> np.ndarray:
    """Greedily group correlated bits into parts of near-equal length and return their bit masks.

    This concentrates the skew in a few parts, which codes in hot buckets can then avoid probing.
    """
    affinity = np.abs(correlation).round(6)
    np.fill_diagonal(affinity, 0)
    unassigned, masks = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part_length = len(unassigned) // remaining_parts
        part_bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part_bits) < part_length:
            part_bits.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, part_bits)].sum(axis=1).argmax()
                )
            )
        masks.append(sum(1 << bit for bit in part_bits))
    return np.array(masks, np.uint64).view(np.int64)


def choose_part_count(n_codes: int, max_distance: int) -> int:
    """Return the part count with the lowest cost per code, assuming uniformly distributed codes."""

    def estimate_cost(n_parts: int) -> float:
        costs = np.tile(
            _average_costs(BITS // n_parts, max_distance, n_codes), (1, n_parts, 1)
        )
        thresholds = allocate_thresholds(costs)[0]
        return costs[0, 0, thresholds + 1].sum() + n_parts * _PROBE_COST

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each code's lowest-cost valid thresholds by dynamic programming over the parts.

    `costs[code, part, t + 1]` is the cost of threshold t, from -1 up to the maximum distance.
    """
    n_codes, n_parts, n_budgets = costs.shape
    # min_costs[:, b] is the cost of allocating budget b to the parts so far; threshold t uses t + 1.
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, n_parts):
        option_costs = np.full((n_codes, n_budgets, n_budgets), np.inf)
        for budget in range(n_budgets):
            option_costs[:, budget:, budget] = (
                min_costs[:, : n_budgets - budget] + costs[:, part, budget, None]
            )
        min_costs = option_costs.min(axis=2)
        backpointers.append(option_costs.argmin(axis=2))

    budgets = np.empty((n_codes, n_parts), np.int64)
    budgets[:, 0] = n_budgets - 1
    for part in range(n_parts - 1, 0, -1):
        budgets[:, part] = backpointers[part - 1][np.arange(n_codes), budgets[:, 0]]
        budgets[:, 0] -= budgets[:, part]
    return budgets - 1


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses the buckets that each code probes. `fullest` has rows of (part, bits, bucket size)."""

    masks: np.ndarray
    max_distance: int
    count: int
    fullest: np.ndarray

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Return estimated candidate counts plus probe costs, for `allocate_thresholds`."""
        costs = np.empty((len(codes), len(self.masks), self.max_distance + 2))
        for part, mask in enumerate(self.masks):
            costs[:, part] = _average_costs(
                len(_single_bit_masks(mask)), self.max_distance, self.count
            )
            _, bits, sizes = self.fullest[self.fullest[:, 0] == part].T
            distances = _hamming_distance((codes & mask)[:, None], bits)
            code_idx, bucket_idx = np.nonzero(distances <= self.max_distance)
            candidate_counts = np.zeros_like(costs[:, part])
            np.add.at(
                candidate_counts,
                (code_idx, distances[code_idx, bucket_idx] + 1),
                sizes[bucket_idx],
            )
            costs[:, part] += candidate_counts.cumsum(axis=1)
        return costs

    def probes(self, batches: Batches) -> Iterator[Columns]:
        """Yield a probe for every bucket within each code's thresholds."""
        for batch in batches:
            codes = batch["code"].to_numpy()
            thresholds = allocate_thresholds(self.costs(codes))
            for part, (mask, part_thresholds) in enumerate(
                zip(self.masks, thresholds.T)
            ):
                for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                    flips = _enumerate_flip_masks(mask, threshold)
                    probe_codes = codes[part_thresholds == threshold]
                    for chunk in chunk_by_weight(
                        np.full(len(probe_codes), len(flips)), _BATCH_PAIRS
                    ):
                        bits = ((probe_codes[chunk] & mask)[:, None] ^ flips).ravel()
                        repeated_codes = np.repeat(probe_codes[chunk], len(flips))
                        yield {
                            "code": repeated_codes,
                            "part": np.full(len(bits), part),
                            "bits": bits,
                        }


def _average_costs(part_length: int, max_distance: int, n_codes: int) -> np.ndarray:
    bucket_counts = np.cumsum(
        [0.0, *(comb(part_length, flips) for flips in range(max_distance + 1))]
    )
    return bucket_counts * (_PROBE_COST + n_codes / 2**part_length)


def _single_bit_masks(mask: np.int64) -> list[int]:
    return [bit for bit in (np.int64(1) << np.arange(BITS)).tolist() if bit & mask]


def _enumerate_flip_masks(mask: np.int64, max_flips: int) -> np.ndarray:
    """Return every XOR mask that flips up to `max_flips` bits of `mask`."""
    bits = _single_bit_masks(mask)
    return np.array(
        [sum(subset) for n in range(max_flips + 1) for subset in combinations(bits, n)],
        np.int64,
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bucket_keys(masks: np.ndarray) -> Column:
    return F.array(
        [
            F.struct(
                F.lit(part).alias("part"), F.col("code").bitwiseAND(mask).alias("bits")
            )
            for part, mask in enumerate(masks.tolist())
        ]
    )


def _assign_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Salt each bucket into a grid of tiles so that an entry and a probe share exactly one tile.

    Each entry is replicated across one row of the grid, and each probe across one column.
    """
    grid_size = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    replicated = df.select(
        "*",
        F.pmod(F.xxhash64("code"), grid_size).alias("own"),
        F.explode(F.sequence(F.lit(0), grid_size - 1)).alias("each"),
    )
    probe_tile = F.xxhash64("part", "bits", "each", "own")
    entry_tile = F.xxhash64("part", "bits", "own", "each")
    return replicated.select(
        F.when(F.col("is_probe"), probe_tile).otherwise(entry_tile).alias("tile"),
        "is_probe",
        "code",
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare each probe with its tile's entries. Input must be sorted by tile, entries first."""
    entry_tiles = entries = np.empty(0, np.int64)
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        codes = batch["code"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        carryover_mask = np.isin(entry_tiles, tiles[:1])
        entry_tiles = np.concatenate([entry_tiles[carryover_mask], tiles[~is_probe]])
        entries = np.concatenate([entries[carryover_mask], codes[~is_probe]])

        probes = codes[is_probe]
        starts = np.searchsorted(entry_tiles, tiles[is_probe], "left")
        counts = np.searchsorted(entry_tiles, tiles[is_probe], "right") - starts
        for chunk in chunk_by_weight(counts, _BATCH_PAIRS):
            probe_codes = np.repeat(probes[chunk], counts[chunk])
            entry_codes = entries[concat_ranges(starts[chunk], counts[chunk])]
            is_edge = (probe_codes > entry_codes) & (
                _hamming_distance(probe_codes, entry_codes) <= max_distance
            )
            node, other = contract_local_components(
                probe_codes[is_edge], entry_codes[is_edge]
            )
            yield {"node": node, "other": other}
