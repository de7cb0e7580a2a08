"""BiGRU gradients are correct, and the classifier detects toxic passages at any position."""

from random import Random

import numpy as np
import pytest

from closebook.llm import bigru
from closebook.llm.corpus import read_table
from closebook.llm.learning import Weights
from closebook.llm.queries import toxicity_scores
from closebook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from closebook.llm.window_classifier import ClassifierSettings
from tests.comparison import sort_rows, collect_rows
from tests.llm.gradients import numeric_gradient
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic insults used as toxic test vocabulary.
INSULTS = ["zorkface", "zorkhead", "zorkbrain", "blargish"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for doc_id in range(300):
        words = generate_text(rng.randint(20, 150), doc_id).split()
        for _ in range(2 + len(words) // 40 if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(1, None), (None, 1), (999, 1)]
    return train_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, labels),
        settings=ClassifierSettings(steps=120),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = bigru.network_shapes(inputs=3, hidden=2)
    weights = Weights(shapes, rng.normal(size=len(Weights(shapes).flat)))
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss() -> float:
        return bigru.ForwardPass(weights, inputs, mask).logits @ grad_logits

    grad_weights = weights.zeros()
    grad_inputs = bigru.ForwardPass(weights, inputs, mask).backward(
        grad_logits, grad_weights
    )
    assert grad_weights.flat == pytest.approx(
        numeric_gradient(compute_loss, weights.flat), abs=1e-6
    )
    assert grad_inputs == pytest.approx(
        numeric_gradient(compute_loss, inputs), abs=1e-6
    )


def test_detects_toxic_passage_at_any_offset_with_unseen_spellings(spark, model):
    words = generate_text(20_000, 1000).split()
    offsets = [0, 47, 9_999, 20_000]
    rows = [
        (
            offset,
            " ".join(
                [
                    *words[:offset],
                    "ZORKFACES, you blargishly zorkhead!",
                    *words[offset:],
                ]
            ),
        )
        for offset in offsets
    ]
    for row in score_toxicity(make_documents_df(spark, rows), model).collect():
        assert row.score > 0.5
        assert row.worst_word - 4 <= row.doc_id < row.worst_word + model.settings.window


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (50, "such a blargish zorkface")])
    assert (
        score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert collect_rows(drop_toxic(docs, model, 0.3), "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_score_is_independent_of_other_rows(spark, model):
    batch_scores = dict(
        collect_rows(
            score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS[:13]), model),
            "doc_id",
            "score",
        )
    )
    for row in (EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[12]):
        single_result = score_toxicity(make_documents_df(spark, [row]), model).first()
        assert single_result.score == pytest.approx(
            batch_scores[single_result.doc_id], rel=1e-3
        )


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_model).isEmpty()
    assert score_toxicity(
        make_documents_df(spark, [(1, "a b")]), untrained_model
    ).first().score == pytest.approx(0.1)


def test_recall_and_precision_on_held_out_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir).where("held_out")
    results = (
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives / results.toxic.sum() > 0.9
        and true_positives / results.predicted.sum() > 0.8
    )
