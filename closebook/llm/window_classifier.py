"""A text classifier that reads overlapping windows of words and goes by the surest of them.

A word enters the network as two vectors: its own, and the sum of those of its character n-grams.
The second carries over to inflections and spellings that the labelled texts don't have.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm import bigru
from closebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    chunk_by_weight,
    splitmix64,
    element_row_indices,
    concat_ranges,
    row_sums,
    scatter_sums,
)
from closebook.llm.learning import Adam, Weights, sigmoid
from closebook.llm.words import LOWER_ALPHANUMERIC, SPACE, Words, sliding_uint64

# Lengths in UTF-8 bytes. The spaces before and after a word count, and so mark its ends.
NGRAM_BYTES = range(3, 9)

_BATCH_WINDOWS = 256
_BATCH_BYTES = 1 << 19
_COUNTER_BITS = 22

# Finds the features of one kind: the word that each belongs to, and its key.
FeatureKind = Callable[[Words], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ClassifierSettings:
    """The size of the network and the course of its training.

    Words and n-grams get a vector if they are among the `common_features` most widespread, or among
    the `telling_features` that go with the label most clearly, by a log-likelihood ratio of at
    least `min_evidence`. All others read as unknown, which keeps a few labels from being learned by
    rote.
    """

    window: int = 48
    stride: int = 36
    dimensions: int = 8
    hidden: int = 8
    common_features: int = 16
    telling_features: int = 2048
    min_evidence: float = 7.0
    words_per_text: int = 4
    pooled_windows: int = 12
    steps: int = 400
    texts_per_step: int = 32
    windows_per_text: int = 6
    learning_rate: float = 0.02
    weight_decay: float = 0.1
    feature_dropout: float = 0.3


@dataclass(frozen=True)
class TextWindows:
    """Texts as windows over their words. A text without words has one empty window.

    `codes` numbers the distinct words. Word `c` has the rows `rows[edges[c]:edges[c + 1]]` of the
    embedding table. Text `j` has the windows from `bounds[j]` up to `bounds[j + 1]`.
    """

    codes: np.ndarray
    rows: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def places(
        self, chosen: np.ndarray | slice, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Which steps (step, window) of the chosen windows hold a word, and the codes of those."""
        steps = np.arange(width)[:, None]
        present = steps < self.lengths[chosen]
        return present, self.codes[(self.starts[chosen] + steps)[present]]


@dataclass(frozen=True)
class WindowClassifier:
    """A network with the keys of the words, and then of the n-grams, that have embeddings."""

    settings: ClassifierSettings
    known_words: np.ndarray
    known_ngrams: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        base_rate: float,
        settings: ClassifierSettings,
    ) -> "WindowClassifier":
        """Learn from texts with boolean labels; `base_rate` is the share of true ones at large.

        Unless both labels occur there is nothing to learn, and every text scores `base_rate`.
        """
        known = [
            _select_features(texts, labels, kind, settings)
            for kind in (_word_keys, _ngram_keys)
        ]
        shapes = bigru.network_shapes(2 * settings.dimensions, settings.hidden)
        weights = Weights(
            {"embedding": (sum(map(len, known)), settings.dimensions), **shapes}
        )
        model = cls(settings, *known, weights)
        if labels.any() and not labels.all():
            model._train(model._windows(texts), labels)
        # Training sees both labels equally often.
        weights["output_bias"] += np.log(base_rate / (1 - base_rate))
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability, and the first word of its highest-scoring window.

        The odds of a text are the mean odds of its `pooled_windows` highest windows. One doubtful
        window thus counts for less in a long text, but no length can drown a clear one.
        """
        windows = self._windows(texts)
        logits = self._all_logits(windows).astype(np.float64)
        counts = np.diff(windows.bounds)
        falling = np.lexsort((-logits, element_row_indices(counts)))
        first = windows.bounds[:-1]
        best = falling[first]
        pooled = np.minimum(counts, self.settings.pooled_windows)
        gaps = logits[falling[concat_ranges(first, pooled)]] - np.repeat(
            logits[best], pooled
        )
        means = row_sums(np.exp(gaps), lengths_to_offsets(pooled), np.float64) / pooled
        return (
            sigmoid(logits[best] + np.log(means)),
            windows.starts[best] - windows.starts[first],
        )

    def _windows(self, texts: pa.Array) -> TextWindows:
        counts, codes, distinct = _factorize_words(texts)
        word = [np.empty(0, np.intp)]
        rows = [np.empty(0, np.intp)]
        tables = [
            (_word_keys, self.known_words, 0),
            (_ngram_keys, self.known_ngrams, len(self.known_words)),
        ]
        for some in chunk_by_weight(np.diff(distinct.offsets), _BATCH_BYTES):
            for kind, known, first_row in tables:
                owner, keys = kind(distinct.part(some))
                found = pc.index_in(keys, pa.array(known)).fill_null(-1).to_numpy()
                word.append(some.start + owner[found >= 0])
                rows.append(first_row + found[found >= 0])
        word = np.concatenate(word)
        rows = np.concatenate(rows)
        edges = lengths_to_offsets(
            np.bincount(word, minlength=len(distinct.offsets) - 1)
        )

        # The last window of a text ends with it.
        spare = np.maximum(counts - self.settings.window, 0)
        per_text = 1 + -(-spare // self.settings.stride)
        text = element_row_indices(per_text)
        starts = lengths_to_offsets(counts)[text] + np.minimum(
            self.settings.stride * concat_ranges(0, per_text), spare[text]
        )
        rows = rows[np.argsort(word, kind="stable")]
        return TextWindows(
            codes,
            rows,
            edges,
            starts,
            (counts - spare)[text],
            lengths_to_offsets(per_text),
        )

    def _embed(
        self, word: np.ndarray, rows: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The input vectors of words, and the half of a vector to which each row was added."""
        halves = 2 * word + (rows >= len(self.known_words))
        vectors = scatter_sums(halves, self.weights["embedding"][rows], 2 * n_words)
        return vectors.reshape(n_words, 2 * self.settings.dimensions), halves

    def _run(self, present: np.ndarray, vectors: np.ndarray) -> bigru.ForwardPass:
        inputs = np.zeros((*present.shape, vectors.shape[1]), vectors.dtype)
        inputs[present] = vectors
        return bigru.ForwardPass(self.weights, inputs.mT, present)

    def _all_logits(self, windows: TextWindows) -> np.ndarray:
        vectors, _ = self._embed(
            element_row_indices(np.diff(windows.edges)),
            windows.rows,
            len(windows.edges) - 1,
        )
        logits = np.empty(len(windows.starts), np.float32)
        for first in range(0, len(logits), _BATCH_WINDOWS):
            some = slice(first, first + _BATCH_WINDOWS)
            present, codes = windows.places(some, self.settings.window)
            logits[some] = self._run(present, vectors.take(codes, axis=0)).logits
        return logits

    def _train(self, windows: TextWindows, labels: np.ndarray) -> None:
        """Multiple-instance learning: a label is about a text, and may be owed to any window."""
        settings = self.settings
        random = np.random.default_rng(0)
        bigru.initialize(self.weights, random)
        decay = self.weights.zeros()
        decay["embedding"] = settings.weight_decay
        optimiser = Adam(self.weights, decay.flat, epsilon=1e-3)
        by_label = np.flatnonzero(labels), np.flatnonzero(~labels)
        half = settings.texts_per_step // 2
        for step in range(settings.steps):
            texts = np.concatenate([random.choice(same, half) for same in by_label])
            evenly = random.random((len(texts), 1)) + np.arange(
                settings.windows_per_text
            )
            spread = (
                evenly
                / settings.windows_per_text
                * np.diff(windows.bounds)[texts, None]
            )
            bags = windows.bounds[texts, None] + spread.astype(np.intp)
            gradient = self._gradient(windows, bags, labels[texts], random)
            optimiser.step(
                gradient, settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
            )

    def _gradient(
        self,
        windows: TextWindows,
        bags: np.ndarray,
        labels: np.ndarray,
        random: np.random.Generator,
    ) -> Weights:
        """The gradient of the logistic loss of a soft maximum over each bag of windows."""
        present, codes = windows.places(bags.ravel(), self.settings.window)
        counts = windows.edges[codes + 1] - windows.edges[codes]
        word = element_row_indices(counts)
        rows = windows.rows[concat_ranges(windows.edges[codes], counts)]
        is_kept = random.random(len(rows)) >= self.settings.feature_dropout
        vectors, halves = self._embed(word[is_kept], rows[is_kept], len(codes))
        run = self._run(present, vectors)

        logits = run.logits.reshape(bags.shape)
        peak = logits.max(axis=1, keepdims=True)
        shares = np.exp(logits - peak)
        errors = (
            sigmoid(peak + np.log(shares.mean(axis=1, keepdims=True))) - labels[:, None]
        )
        of_logits = errors * shares / shares.sum(axis=1, keepdims=True) / len(bags)

        gradient = self.weights.zeros()
        of_vectors = run.backward(of_logits.ravel(), gradient).mT[present]
        of_rows = of_vectors.reshape(-1, self.settings.dimensions)[halves]
        gradient["embedding"] = scatter_sums(
            rows[is_kept], of_rows, len(gradient["embedding"])
        )
        return gradient


def _factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """The number of words in each text, each word's code, and the distinct words."""
    counts, spelled = [np.empty(0, np.int64)], []
    for some in chunk_by_weight(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
        words = Words.split(pc.utf8_lower(texts[some]), LOWER_ALPHANUMERIC)
        counts.append(words.counts)
        spelled.append(to_binary_array(words.data, words.offsets))
    coded = (
        pa.chunked_array(spelled, pa.large_binary())
        .combine_chunks()
        .dictionary_encode()
    )
    distinct = Words(
        *get_string_buffers(coded.dictionary), np.array([0, len(coded.dictionary)])
    )
    return np.concatenate(counts), coded.indices.to_numpy(), distinct


def _word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(words.offsets) - 1), words.hashes()


def _ngram_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word of each n-gram, and its bytes as a number."""
    # Shifted by one, each word's stretch begins with the space before it.
    eights = sliding_uint64(np.insert(words.data, 0, SPACE))[: len(words.data)].copy()
    word = element_row_indices(np.diff(words.offsets))
    room = words.offsets[word + 1] + 1 - np.arange(len(word))
    fitting = [np.flatnonzero(room >= size) for size in NGRAM_BYTES]
    keys = [
        eights[places] << 64 - 8 * size for places, size in zip(fitting, NGRAM_BYTES)
    ]
    return word[np.concatenate(fitting)], np.concatenate(keys)


def _select_features(
    texts: pa.Array, labels: np.ndarray, kind: FeatureKind, settings: ClassifierSettings
) -> np.ndarray:
    """The keys of the features of one kind that get embeddings.

    A G-test asks whether the true texts use a feature more than their share of all uses explains.
    """
    keys, counts = _count_features(texts, labels, kind, settings.words_per_text)
    share = (counts[1].sum() + 1) / (counts.sum() + 2)
    used = np.flatnonzero(counts[1] >= 2)
    false, true = counts[:, used].astype(np.float64)
    total = false + true
    evidence = true * np.log(true / (total * share))
    evidence += false * np.log(np.maximum(false, 1) / (total * (1 - share)))
    evidence[true / total < (1 + share) / 2] = 0

    telling = np.argsort(-evidence, kind="stable")[: settings.telling_features]
    common = np.argsort(-total, kind="stable")[: settings.common_features]
    return keys[
        used[np.union1d(telling[evidence[telling] > settings.min_evidence], common)]
    ]


def _count_features(
    texts: pa.Array, labels: np.ndarray, kind: FeatureKind, words_per_text: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of fixed size: the key in each slot, and its uses under either label.

    A text adds one use for each of its distinct words with the feature, up to `words_per_text`. So
    a stem stands out by the family of words that it forms, but not by one word's repeats.
    """
    counts = np.zeros((2, 1 << _COUNTER_BITS), np.int32)
    slot_keys = np.zeros(1 << _COUNTER_BITS, np.uint64)
    for label in (0, 1):
        same = texts.filter(labels == label)
        for some in chunk_by_weight(pc.binary_length(same).to_numpy(), _BATCH_BYTES):
            words = Words.split(pc.utf8_lower(same[some]), LOWER_ALPHANUMERIC)
            text, (word, keys) = element_row_indices(words.counts), kind(words)
            _, firsts = np.unique(
                words.hashes() + text.astype(np.uint64), return_index=True
            )
            is_first = np.isin(word, firsts)
            slots = (splitmix64(keys[is_first]) >> 64 - _COUNTER_BITS).astype(np.int64)
            slot_keys[slots] = keys[is_first]

            uses = np.sort(slots << 32 | text[word[is_first]])
            is_surplus = (
                uses
                == np.pad(uses, (words_per_text, 0), constant_values=-1)[: len(uses)]
            )
            np.add.at(counts[label], uses[~is_surplus] >> 32, np.int32(1))
    return slot_keys, counts
