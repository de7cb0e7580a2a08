"""Quality counts match a reference implementation, and metric bounds filter out low-quality text."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebook.llm.corpus import read_table
from closebook.llm.fertility import (
    ENTROPY_BLOCK,
    detect_dominant_scripts,
    token_entropy,
)
from closebook.llm.quality import drop_low_quality, evaluate_quality
from closebook.llm.queries import quality_verdicts
from closebook.llm.tokenizing import Tokens
from tests.comparison import sort_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CYRILLIC = str.maketrans("abcdefghiklmnoprstuvw", "абцдефгхиклмнопрстувш")


def reference_counts(doc_id, text) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    sizes = len(words), sum(map(len, words))
    return doc_id, *sizes, symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_edge_case_counts_match_reference(spark):
    quality_df = evaluate_quality(make_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_rows(quality_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row) for row in EDGE_CASE_ROWS
    )
    assert quality_df.filter("kept IS NULL OR kept = base_failed").isEmpty()


def test_sample_corpus_matches_reference_counts_and_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    quality_df = quality_verdicts(spark, data_dir)
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert collect_rows(quality_df, *COUNT_COLUMNS) == [
        reference_counts(*row) for row in rows
    ]

    labeled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_each_metric_rejects_outliers_even_when_heavily_duplicated(
    spark_without_broadcasts,
):
    rng = Random(0)
    words = generate_text(300, 99).split()
    # Synthetic low-quality texts, keyed by the metric that should reject them.
    outliers = {
        "chars_per_token": " ".join(f"{rng.getrandbits(40):x}" for _ in words),
        "fallback_share": " ".join(
            word + chr(0x13000 + rng.randrange(900)) for word in words
        ),
        "token_entropy": " | ".join(words),
    }
    clean_rows = [(i, generate_text(300, i), "xx") for i in range(40)]
    clean_rows += [
        (100 + i, generate_text(300, i).translate(CYRILLIC), "xx") for i in range(20)
    ]
    clean_rows += [
        (200, generate_text(300, 50), None),
        (201, generate_text(300, 51), "rare"),
    ]
    rows = clean_rows + [
        (-i, text, "xx")
        for i, text in enumerate(outliers.values(), 1)
        for _ in range(50)
    ]
    rows.append((-9, outliers["fallback_share"], None))
    docs = spark_without_broadcasts.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    )

    reasons = dict(
        evaluate_quality(docs)
        .filter("NOT kept")
        .select("doc_id", "out_of_band")
        .collect()
    )
    assert set(reasons) == {-1, -2, -3, -9}
    assert all(f"{metric}_piece" in reasons[-i] for i, metric in enumerate(outliers, 1))


def test_token_entropy_is_averaged_over_blocks():
    def reference_entropy(ids: list[int]) -> float:
        if len(ids) < 2:
            return len(ids)
        size = min(len(ids), ENTROPY_BLOCK)
        blocks = [
            ids[min(i, len(ids) - size) :][:size] for i in range(0, len(ids), size)
        ]
        bits = [
            -n / size * log2(n / size)
            for block in blocks
            for n in Counter(block).values()
        ]
        return sum(bits) / len(blocks) / log2(size)

    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(0, 40, n).tolist() for n in (0, 1, 2, 30, ENTROPY_BLOCK, 700, 0)
    ]
    assert token_entropy(Tokens.of(sequences)).tolist() == pytest.approx(
        list(map(reference_entropy, sequences))
    )


def test_detects_dominant_script_by_letter_count():
    texts = ["déjà vu да", "привет, ok", "漢字です漢", "12 + 3", ""]
    assert detect_dominant_scripts(pa.array(texts)) == [
        "LATIN",
        "CYRILLIC",
        "CJK",
        "NONE",
        "NONE",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()
