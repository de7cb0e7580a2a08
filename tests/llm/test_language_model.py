"""Test that counts are exact, probabilities sum to one, and context improves held-out scores."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.language_model import LanguageModel, ModelSettings
from closebook.llm.learning import Weights
from closebook.llm.log_bilinear import NOISE_GROUP, NOISE_SAMPLES, LogBilinear
from closebook.llm.queries import language_model_scores
from closebook.sql_twins import get_sql_equivalent
from tests.comparison import assert_same_rows, sort_rows, collect_rows, run_in_duckdb
from tests.llm.gradients import numeric_gradient
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(6)), context=2, dimensions=3
    )
    weights = Weights(
        untrained.weights.shapes, rng.normal(size=len(untrained.weights.flat))
    )
    return LogBilinear(untrained.frequencies, weights)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    weights = network.weights
    contexts = rng.integers(0, 7, (64, 2))
    targets = rng.integers(0, 6, 64)
    noise = network.draw_noise(64, rng)

    def compute_loss() -> float:
        predicted = weights["context"][contexts].reshape(64, -1) @ weights["positions"]
        scores = predicted @ weights["target"][:, :-1].T + weights["target"][:, -1]
        p_model = np.exp(scores) * network.frequencies
        p_real = p_model / (p_model + NOISE_SAMPLES * network.frequencies)
        p_noise = np.take_along_axis(
            1 - p_real, noise.repeat(NOISE_GROUP, axis=0), axis=1
        )
        return -(np.log(p_real[range(64), targets]).sum() + np.log(p_noise).sum()) / 64

    gradient = network.contrastive_gradient(contexts, targets, noise)
    assert gradient.flat == pytest.approx(
        numeric_gradient(compute_loss, weights.flat), abs=1e-4
    )


def test_known_and_unknown_token_probabilities_sum_to_one(spark):
    settings = ModelSettings(own_classes=4, suffix_classes=3, context=1, head_words=12)
    rows = [(i, generate_text(30, i)) for i in range(4)]
    model = LanguageModel.train(make_documents_df(spark, rows), settings)
    head = model.head.value

    def get_class_ids(words: list[str]) -> np.ndarray:
        return head.look_up(pa.array(words, pa.large_string()))[0]

    oov_words = [f"unseen{index}" for index in range(40)]
    words = [
        *{w for _, text in rows for w in text.split()},
        *dict(zip(get_class_ids(oov_words), oov_words)).values(),
    ]
    scores = [
        score
        for _, score in collect_rows(
            model.score(make_documents_df(spark, enumerate([*words, ""]))),
            "doc_id",
            "score",
        )
    ]
    # The score of a one-word text includes the end-of-text probability, so divide it out.
    end_classes = np.repeat(get_class_ids([""]), len(words))
    p_end = np.exp(
        model.network.log_probabilities(get_class_ids(words)[:, None], end_classes)
    )
    p_end *= (len(rows) + settings.smoothing) / model.class_mass[end_classes]
    assert (10 ** np.array(scores) / np.append(p_end, 1)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("head_words", [0, 20, 10**5])
def test_counts_are_exact_for_any_head_vocabulary_size(spark, head_words):
    train_rows = EDGE_CASE_ROWS[::2]
    model = LanguageModel.train(
        make_documents_df(spark, train_rows), ModelSettings(head_words=head_words)
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), ""]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*split_words(text), ""]]
        base_score = sum(log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    scored_df = model.score(make_documents_df(spark, EDGE_CASE_ROWS))
    actual = collect_rows(
        scored_df.where("score < 0"), "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    scores = language_model_scores(spark, str(sample_data / "sf0.01")).toArrow()
    expected = run_in_duckdb(
        get_sql_equivalent("unigram_scores"), sample_data / "sf0.01"
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15


def test_learns_word_order_across_partitions(spark):
    rng = Random(0)
    cycle = "north east south west up down".split()
    rows = [(i, " ".join((cycle * 60)[i % 6 : 200 + i])) for i in range(120)]
    model = LanguageModel.train(make_documents_df(spark, rows).repartition(3, "doc_id"))
    eval_rows = [(0, " ".join(cycle * 5)), (1, " ".join(rng.sample(cycle * 5, 30)))]
    ordered, shuffled = sorted(
        model.score(make_documents_df(spark, eval_rows)).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score > shuffled.score


def test_empty_tables(spark):
    model = LanguageModel.train(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    row = model.score(make_documents_df(spark, [(1, "never seen")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
