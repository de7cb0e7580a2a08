"""Document scoring with a neural language model trained on the corpus itself.

A text is tokenised into words (lower-casing A-Z only) followed by an end token. The vocabulary
grows with the corpus and is too large for an output layer, so token probabilities are factorised:

    P(token | context) = P(class | classes of the context) * P(token | class)

The first factor comes from a `LogBilinear` model. The most frequent tokens each have their own
class, and the rest are bucketed by suffix. The second factor comes from smoothed counts, with an
extra entry per class for out-of-vocabulary words. Both factors are exactly normalised.

Token counts stay in a distributed table. Only a bounded head of frequent tokens is broadcast, which
removes the hot keys from the join that looks up the remaining tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    splitmix64,
    element_row_indices,
    row_sums,
)
from closebook.llm.corpus import select_texts, sanitize_text
from closebook.llm.learning import Adam, Weights
from closebook.llm.log_bilinear import NOISE_GROUP, LogBilinear
from closebook.llm.words import LOWER_NON_SPACE, Words, sliding_uint64
from closebook.llm.workers import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    map_texts,
    sum_over_tasks,
    slice_text_batches,
)
from closebook.operators.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_LENGTH = 64
_BATCH_TOKENS = 2048


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    `head_words` caps the size of the broadcast vocabulary. The training texts are split by hash
    across `rounds` rounds, so training makes a single pass over the corpus. In each round, every
    task trains a copy of the model on its partition and Spark averages the copies.
    """

    own_classes: int = 192
    suffix_classes: int = 256
    context: int = 3
    dimensions: int = 12
    smoothing: float = 0.1
    head_words: int = 1 << 17
    rounds: int = 3
    learning_rate: float = 0.03


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens by descending count, and the token-to-class mapping."""

    tokens: pa.Array
    counts: np.ndarray
    own_classes: int
    suffix_classes: int

    @property
    def n_classes(self) -> int:
        """Total number of classes. Single-token classes are numbered before suffix classes."""
        return self.own_classes + self.suffix_classes

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class and count. The count is 0 for tokens outside the head."""
        rank = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        data, offsets = get_string_buffers(tokens)
        lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        suffix = sliding_uint64(data)[offsets[1:] - lengths] << (
            64 - 8 * lengths
        ).astype(np.uint64)
        suffix_class = self.own_classes + (
            splitmix64(suffix) % self.suffix_classes
        ).astype(np.intp)
        return (
            np.where(rank < self.own_classes, rank, suffix_class),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` has one (`token`, `count`) row per distinct token."""

    settings: ModelSettings
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Broadcast
    class_mass: np.ndarray
    network: LogBilinear

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train on the full `text` of every row, including duplicates. Nulls are treated as empty.

        With empty input, the model assigns the same probability to every class.
        """
        texts = docs.select(sanitize_text().alias("text"))
        counts = map_batches(texts, _count_tokens, "token string, count bigint")
        counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
        n_tokens, n_distinct, head = _summarize_vocabulary(counts, settings)
        broadcast_head = docs.sparkSession.sparkContext.broadcast(head)

        mass_fn = partial(
            _compute_class_mass, head=broadcast_head, smoothing=settings.smoothing
        )
        mass = sum_over_tasks(counts, mass_fn, head.n_classes)
        mass[head.own_classes :] += settings.smoothing

        network = LogBilinear.untrained(
            mass / mass.sum(), settings.context, settings.dimensions
        )
        for round_idx in range(settings.rounds):
            shard = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(settings.rounds)) == round_idx
            )
            train_fn = partial(
                _train_partition,
                start=network,
                head=broadcast_head,
                settings=settings,
                number=round_idx,
            )
            totals = sum_over_tasks(shard, train_fn, len(network.weights.flat) + 1)
            if totals[-1]:
                avg_weights = (totals[:-1] / totals[-1]).astype(np.float32)
                network = replace(
                    network, weights=Weights(network.weights.shapes, avg_weights)
                )
        return cls(
            settings, counts, n_tokens, n_distinct, broadcast_head, mass, network
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text, producing one output row per input row regardless of its id.

        Returns `doc_id`, `text_hash`, `n_tokens`, `n_known` (tokens seen in training), `score` (the
        log10 probability) and `base_score` (the smoothed unigram log10 probability). A null or
        empty text is scored as just the end token. Other columns are ignored, and empty input
        produces an empty result.
        """
        smoothing = self.settings.smoothing
        score_fn = partial(
            _score_texts,
            network=self.network,
            head=self.head,
            mass=self.class_mass,
            settings=self.settings,
        )
        schema = (
            "n_tokens bigint, class_log double, head_log double, tail array<string>"
        )
        scored = map_texts(select_texts(docs), score_fn, schema)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        # Score all tail tokens as out-of-vocabulary, then add a correction for those that match.
        tail_matches = (
            scored.select("row", F.explode("tail").alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(1 + F.col("count") / smoothing)).alias("gain"),
            )
        )
        joined = scored.withColumn("tail", F.size("tail")).join(
            tail_matches, "row", "left"
        )
        count_log = (
            F.col("head_log") + F.col("tail") * log10(smoothing) + F.zeroifnull("gain")
        )
        total_log = log10(self.n_tokens + smoothing * (self.n_distinct + 1))
        return joined.select(
            "doc_id",
            "text_hash",
            "n_tokens",
            (F.col("n_tokens") - F.col("tail") + F.zeroifnull("found")).alias(
                "n_known"
            ),
            (count_log - F.col("n_tokens") * total_log).alias("base_score"),
            (count_log + F.col("class_log")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the dictionary-encoded tokens, the batch vocabulary and each text's token offsets."""
    words = Words.split(texts, LOWER_NON_SPACE)
    codes, vocab = words.encoded()
    codes = np.insert(codes, words.bounds[1:], len(vocab))
    vocab = pa.concat_arrays([vocab, pa.array([END_TOKEN], vocab.type)])
    return codes, vocab, lengths_to_offsets(words.counts + 1)


def _build_contexts(
    classes: np.ndarray, offsets: np.ndarray, length: int, pad_class: int
) -> np.ndarray:
    """Return the `length` classes preceding each token, left-padding each text with `pad_class`."""
    window_starts = np.arange(len(classes)) + length * element_row_indices(
        np.diff(offsets)
    )
    padded = np.full(window_starts[-1] + length + 1, pad_class)
    padded[window_starts + length] = classes
    return np.stack(
        [padded[window_starts + position] for position in range(length)], axis=1
    )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, limit=BATCH_BYTES):
        codes, vocab, _ = _tokenize(batch["text"])
        yield {"token": vocab, "count": np.bincount(codes)}


def _summarize_vocabulary(
    counts: DataFrame, settings: ModelSettings
) -> tuple[int, int, HeadVocabulary]:
    """Return the total token count, the distinct token count and the head vocabulary.

    The head cutoff comes from a histogram of the counts, which avoids sorting the full vocabulary.
    """
    bucket = F.when(
        F.octet_length("token") <= _MAX_HEAD_WORD_LENGTH, F.floor(8 * F.log2("count"))
    )
    aggregates = F.sum("count").alias("uses"), F.count("*").alias("size")
    histogram = counts.groupBy(bucket.alias("level")).agg(*aggregates).collect()
    min_bucket = float("inf")
    remaining = settings.head_words
    for row in sorted(
        (row for row in histogram if row.level is not None), reverse=True
    ):
        remaining -= row.size
        if remaining >= 0:
            min_bucket = row.level

    top = counts.filter(bucket >= min_bucket).toArrow()
    top = top.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = top["token"].combine_chunks().cast(pa.large_string())
    own_classes = min(settings.own_classes, len(top))
    head = HeadVocabulary(
        tokens, top["count"].to_numpy(), own_classes, settings.suffix_classes
    )
    return sum(row.uses for row in histogram), sum(row.size for row in histogram), head


def _compute_class_mass(
    batches: Batches, head: Broadcast, smoothing: float
) -> np.ndarray:
    mass = np.zeros(head.value.n_classes)
    for batch in batches:
        classes, _ = head.value.look_up(batch["token"])
        mass += np.bincount(classes, batch["count"].to_numpy() + smoothing, len(mass))
    return mass


def _train_partition(
    batches: Batches,
    start: LogBilinear,
    head: Broadcast,
    settings: ModelSettings,
    number: int,
) -> np.ndarray:
    """Train a copy of the `start` model on this partition for round `number`.

    Returns the weights multiplied by the token count, followed by that count, for averaging.
    """
    network = replace(
        start, weights=Weights(start.weights.shapes, start.weights.flat.copy())
    )
    optimiser = Adam(network.weights)
    rng = np.random.default_rng([number, TaskContext.get().partitionId()])
    tokens_seen = 0
    for batch in slice_text_batches(batches):
        codes, vocab, offsets = _tokenize(batch["text"])
        classes = head.value.look_up(vocab)[0][codes]
        contexts = _build_contexts(
            classes, offsets, settings.context, head.value.n_classes
        )
        order = np.resize(
            rng.permutation(len(classes)), len(classes) + -len(classes) % NOISE_GROUP
        )
        for minibatch_start in range(0, len(order), _BATCH_TOKENS):
            indices = order[minibatch_start : minibatch_start + _BATCH_TOKENS]
            noise = network.draw_noise(len(indices), rng)
            gradient = network.contrastive_gradient(
                contexts.take(indices, axis=0), classes[indices], noise
            )
            lr_decay = (1 + number) * (1 + tokens_seen / (64 * _BATCH_TOKENS)) ** 0.5
            optimiser.step(gradient, settings.learning_rate / lr_decay)
            tokens_seen += len(indices)
    return tokens_seen * np.append(network.weights.flat, 1.0)


def _score_texts(
    texts: pa.Array,
    network: LogBilinear,
    head: Broadcast,
    mass: np.ndarray,
    settings: ModelSettings,
) -> Columns:
    """Compute each text's partial score, omitting count terms for its `tail` (non-head tokens)."""
    codes, vocab, offsets = _tokenize(texts)
    classes, counts = head.value.look_up(vocab)
    classes = classes[codes]
    contexts = _build_contexts(classes, offsets, settings.context, head.value.n_classes)
    class_logs = (
        network.log_probabilities(contexts, classes) - np.log(mass)[classes]
    ) / np.log(10)
    head_logs = np.where(counts > 0, np.log10(counts + settings.smoothing), 0)[codes]
    tail_indices = np.flatnonzero((counts == 0)[codes])
    tail_offsets = pa.array(np.searchsorted(tail_indices, offsets), pa.int32())
    return {
        "n_tokens": np.diff(offsets),
        "class_log": row_sums(class_logs, offsets, np.float64),
        "head_log": row_sums(head_logs, offsets, np.float64),
        "tail": pa.ListArray.from_arrays(tail_offsets, vocab.take(codes[tail_indices])),
    }
