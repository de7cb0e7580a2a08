"""Toxicity scoring with a recurrent network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import splitmix64
from closebook.llm.corpus import keep_documents, select_texts, sanitize_text
from closebook.llm.window_classifier import ClassifierSettings, WindowClassifier
from closebook.llm.words import LOWER_ALPHANUMERIC, Words, shingle_hashes
from closebook.llm.workers import Columns, map_texts, text_score
from closebook.operators.frames import union_all
from closebook.operators.scratch import materialize


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    texts_per_label: int = 3000,
    bytes_per_label: int = 8 << 20,
    settings: ClassifierSettings = ClassifierSettings(),
) -> WindowClassifier:
    """Fit a classifier to `labels_df` (`doc_id`, `toxic`), using only the text as input.

    Trains on whole texts sampled in hash order. Each class contributes at most `texts_per_label`
    texts, stopping after the text that reaches `bytes_per_label`. Exact duplicates and most
    near-duplicates are removed so that their incidental words aren't learned as toxic.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to
    toxic. Unless both classes are present, every text scores the smoothed toxic base rate, which
    is 0.1 when there are no labels.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sizes_df = select_texts(docs_df).select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    labelled_df = materialize(
        sizes_df.join(doc_labels_df.dropna(), "doc_id")
        .groupBy("text_hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    base_rate = labelled_df.agg(
        (F.count_if("toxic") + 0.1) / (F.count("*") + 1)
    ).first()[0]

    class_dfs = labelled_df.filter("toxic"), labelled_df.filter("NOT toxic")
    class_window = Window.partitionBy("toxic").orderBy("text_hash")
    sampled_df = materialize(
        union_all(df.orderBy("text_hash").limit(texts_per_label) for df in class_dfs)
        .withColumn("bytes_before", F.sum("bytes").over(class_window) - F.col("bytes"))
        .filter(F.col("bytes_before") < bytes_per_label)
    )
    texts_df = (
        select_texts(keep_documents(docs_df, sampled_df))
        .select("text_hash", "text")
        .distinct()
    )
    sample = (
        texts_df.join(F.broadcast(sampled_df), "text_hash")
        .toArrow()
        .sort_by("text_hash")
    )
    sample = sample.take(_deduplicate_by_minhash(sample["text"].combine_chunks()))
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), is_toxic, base_rate, settings
    )


def score_toxicity(docs_df: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return `doc_id`, `text_hash`, `score` (0 to 1) and `worst_word` for each document.

    `worst_word` is the word offset of the highest-scoring window. All overlapping windows are scored
    and the top ones pooled, so a toxic passage isn't diluted by a long text. Null or empty text is
    scored as one empty window. Every row is scored regardless of its id, other columns are ignored,
    and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return dict(zip(("score", "worst_word"), model.score(texts)))

    return map_texts(
        select_texts(docs_df), score_batch, "score double, worst_word bigint"
    )


def drop_toxic(
    docs_df: DataFrame, model: WindowClassifier, threshold: float
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Does not shuffle."""
    score = text_score(
        docs_df.sparkSession, lambda texts: model.score(texts)[0], sanitize_text()
    )
    return docs_df.filter(score < threshold)


def _deduplicate_by_minhash(texts: pa.Array, shingle_words: int = 5) -> np.ndarray:
    """Return the index of the first text for each distinct MinHash value."""
    min_hashes = np.arange(len(texts), dtype=np.uint64)
    for i in range(len(texts)):
        words = Words.split(texts[i : i + 1], LOWER_ALPHANUMERIC)
        if len(starts := words.window_starts(shingle_words)):
            min_hashes[i] = splitmix64(
                shingle_hashes(words.hashes(), starts, shingle_words)
            ).min()
    return np.sort(np.unique(min_hashes, return_index=True)[1])
