"""Quality filtering based on tokenizer fertility.

With a public vocabulary, prose in a given language has tokenization metrics in a narrow range.
Noise needs more tokens per character, corrupt encodings fall back to raw bytes, and lists or spam
repeat a few tokens. The expected ranges are learned from the corpus, per language and script.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import repetition
from closebook.llm.corpus import drop_documents, select_texts
from closebook.llm.fertility import (
    ENTROPY_BLOCK,
    detect_dominant_scripts,
    measure_tokenizer_fit,
)
from closebook.llm.tokenizing import WordEncoder, vocabulary_path
from closebook.llm.words import NON_SPACE, Words
from closebook.llm.worker_memory import get_or_create_cached
from closebook.llm.workers import Columns, map_texts
from closebook.operators.lookup import Lookup
from closebook.operators.scratch import materialize

# Deviation always allowed (below, above) the peer group's median. Mixed-language text has more
# varied tokens without being lower quality, and a low fallback rate is never a defect.
METRIC_TOLERANCES = {
    "chars_per_token": (0.75, 1.5),
    "fallback_share": (1.0, 0.1),
    "token_entropy": (0.05, 0.15),
}

# A normal distribution's quartiles lie this many standard deviations from its median.
_QUARTILE_DEVIATIONS = 0.6745


def default_vocabularies(folder: str | None = None) -> dict[str, str]:
    """Return paths to a byte-fallback SentencePiece vocabulary and a multilingual byte-level one."""
    return {
        "piece": vocabulary_path("piece_bpe_32k.model", folder),
        "multi": vocabulary_path("byte_bpe_multi_50k.tiktoken", folder),
    }


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails outright with fewer than `min_words` words, or with over `max_repeat_percent` of
    them in repeated n-grams. Otherwise each metric must lie in a band around the median of its peer
    group: the distinct texts of the same language, script and length class. Each side of the band
    spans `deviations` robust standard deviations, and at least the metric's `tolerances`.

    A group with fewer than `min_peers` texts falls back to all languages of the script, with a band
    twice as wide. If that group is also too small, the fertility checks are skipped.
    """

    vocabularies: Mapping[str, str] = field(default_factory=default_vocabularies)
    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 4.0
    tolerances: Mapping[str, tuple[float, float]] = field(
        default_factory=METRIC_TOLERANCES.copy
    )
    min_peers: int = 10

    @property
    def measured(self) -> dict[str, str]:
        """Mapping of column name to metric, such as `token_entropy_piece` to `token_entropy`."""
        return {
            f"{metric}_{name}": metric
            for name in self.vocabularies
            for metric in METRIC_TOLERANCES
        }


def evaluate_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Compute metrics on each full text, fit bands on the corpus, and mark each row pass or fail.

    Returns `doc_id`, `text_hash`, `lang`, `script`, the counts of `repetition.SCHEMA`, the metrics
    for each vocabulary, `base_failed`, `out_of_band` (names of the failing metrics) and `kept`.

    A null or empty text has no words and fails. If `lang` is null or missing, the script determines
    the peer group. Duplicate rows are all evaluated but count once when fitting, so they cannot
    skew a band. Other columns are ignored, and empty input produces empty output.
    """
    rules = rules or QualityRules()
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    schema = f"script string, {repetition.SCHEMA}, n_tokens bigint, "
    schema += ", ".join(f"{column} double" for column in rules.measured)
    compute_metrics = partial(_compute_metrics, vocabularies=dict(rules.vocabularies))
    metrics_df = materialize(
        map_texts(
            select_texts(docs, lang.cast("string").alias("lang")),
            compute_metrics,
            schema,
        )
    )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    df = metrics_df.select(
        "*",
        ((F.col("n_words") < rules.min_words) | too_repetitive).alias("base_failed"),
        # Below one block, shorter texts have noisier metrics and higher entropy.
        F.length(F.bin(F.least("n_tokens", F.lit(ENTROPY_BLOCK)))).alias(
            "length_class"
        ),
    )
    peers = df.filter("NOT base_failed")
    for level, keys in (("language", ["lang", "script"]), ("script", ["script"])):
        keys = [*keys, "length_class"]
        df = Lookup(_fit_bands(peers, keys, level, rules), keys).join(df)

    violations = [
        F.when(_is_out_of_band(column, rules), F.lit(column))
        for column in rules.measured
    ]
    return df.select(
        *metrics_df.columns,
        "base_failed",
        F.array_compact(F.array(violations)).alias("out_of_band"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("out_of_band") == 0))


def drop_low_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Drop the rows of `docs` that `evaluate_quality` rejects, preserving all columns."""
    return drop_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def _compute_metrics(texts: pa.Array, vocabularies: Mapping[str, str]) -> Columns:
    words = Words.split(texts, NON_SPACE)
    word_ids, distinct_words = words.encoded()
    columns = {
        "script": detect_dominant_scripts(texts),
        **repetition.compute_surface_counts(texts, words, word_ids),
    }
    for name, path in vocabularies.items():
        encoder = get_or_create_cached(WordEncoder, path)
        tokens = encoder.encode(distinct_words).take(word_ids).joined(words.bounds)
        metrics = measure_tokenizer_fit(
            tokens, encoder.is_fallback, columns["word_chars"]
        )
        columns.setdefault("n_tokens", tokens.counts)
        columns |= {f"{metric}_{name}": values for metric, values in metrics.items()}
    return columns


def _fit_bands(
    peers: DataFrame, keys: Sequence[str], level: str, rules: QualityRules
) -> DataFrame:
    """Compute each metric's median and robust standard deviation for large enough peer groups."""
    # Rounding lowers the cardinality, which keeps exact percentiles cheap for any group size.
    rounded = [F.rint(1000 * F.col(column)).alias(column) for column in rules.measured]
    bands = []
    for column in rules.measured:
        quartiles = F.percentile(column, [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] / 1000 for i in range(3))
        # Low-quality texts cluster on one side, so the nearer quartile is the more robust estimate.
        deviation = F.least(median - q1, q3 - median) / _QUARTILE_DEVIATIONS
        bands.append(median.alias(f"{level}_middle_{column}"))
        bands.append(deviation.alias(f"{level}_deviation_{column}"))
    groups = peers.select(*keys, "text_hash", *rounded).distinct().groupBy(*keys)
    group_stats = groups.agg(F.count("*").alias("peers"), *bands)
    return group_stats.filter(F.col("peers") >= rules.min_peers).drop("peers")


def _is_out_of_band(column: str, rules: QualityRules) -> Column:
    median, deviation = (
        F.coalesce(f"language_{stat}_{column}", f"script_{stat}_{column}")
        for stat in ("middle", "deviation")
    )
    lower_tolerance, upper_tolerance = rules.tolerances[rules.measured[column]]
    tolerance = F.when(F.col(column) < median, lower_tolerance).otherwise(
        upper_tolerance
    )
    width_factor = F.when(F.isnull(f"language_middle_{column}"), 2).otherwise(1)
    max_deviation = width_factor * F.greatest(rules.deviations * deviation, tolerance)
    return F.abs(F.col(column) - median) > max_deviation
