"""Lightweight ML models that flag price data quality issues."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.analytics.prices import security_date_window
from closebook.conventions import SECURITY_PARTITION_KEY
from closebook.operators.frames import max_subquery
from closebook.operators.scratch import materialize

log = logging.getLogger(__name__)

_RECENT_ROWS = 5

# Number of quantization levels for the price jump feature.
_JUMP_LEVELS = 10_000


def score_split_days(
    fact: DataFrame, valid_splits: DataFrame, holdout_days: int = 45
) -> DataFrame:
    """Score how likely each change between consecutive positive closes is to be a stock split.

    Published splits are used only as labels. The features are the size of the jump and whether
    the close was unchanged before it, as happens during a pre-split trading halt. A high
    `score` without `has_split` suggests a split that is missing from the source.
    """
    # Unpriced rows get separate window partitions and are kept only to find the max trade date.
    price_window = Window.partitionBy(*SECURITY_PARTITION_KEY, "is_priced").orderBy(
        "trade_date"
    )
    previous_close = F.lag("close_price").over(price_window)
    halted = previous_close.eqNullSafe(F.lag("close_price", 2).over(price_window))
    jump = F.tanh(F.abs(F.ln("close_price") - F.ln(previous_close)))
    price_changes = fact.withColumn("is_priced", F.col("close_price") > 0).select(
        "sec_id",
        "trade_date",
        "is_priced",
        F.lag("trade_date").over(price_window).alias("previous_date"),
        F.try_divide("close_price", previous_close).alias("price_ratio"),
        (F.rint(jump * _JUMP_LEVELS) / _JUMP_LEVELS).alias("jump"),
        halted.cast("double").alias("halted"),
    )
    labelled = materialize(_with_split_label(price_changes, valid_splits))
    examples = labelled.filter("is_priced AND previous_date IS NOT NULL").withColumn(
        "held_out", _is_among_last_days(labelled, holdout_days)
    )
    score = _fit_probability_column(
        examples.filter("NOT held_out"),
        ["jump", "halted"],
        "has_split",
        untrained=F.col("jump"),
    )
    return examples.select(
        "sec_id",
        "trade_date",
        "price_ratio",
        "has_split",
        "held_out",
        score.alias("score"),
    )


def forecast_missing_prices(fact: DataFrame, forecast_days: int = 30) -> DataFrame:
    """Predict the `probability` of a missing close for the fact table's last `forecast_days`.

    The model is trained on earlier days. Features use only the security's preceding rows: the
    overall null rate, the recent null rate, and whether the previous close was null. Nulls
    cluster in a few long streaks, which the model can overfit, so its prediction is averaged
    with the security's overall null rate.
    """
    is_missing = F.isnull("close_price").cast("double")
    features = {
        "missing_share": F.avg(is_missing).over(
            security_date_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "missing_lately": F.avg(is_missing).over(
            security_date_window().rowsBetween(-_RECENT_ROWS, -1)
        ),
        "missing_last": F.lag(is_missing).over(security_date_window()),
    }
    featurized = materialize(
        fact.select(
            "sec_id",
            "trade_date",
            F.isnull("close_price").alias("price_missing"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    examples = featurized.filter("missing_last IS NOT NULL")
    is_forecast_day = _is_among_last_days(featurized, forecast_days)
    null_rate = F.col("missing_share")
    prediction = _fit_probability_column(
        examples.filter(~is_forecast_day),
        list(features),
        "price_missing",
        untrained=null_rate,
    )
    return examples.filter(is_forecast_day).select(
        "sec_id",
        "trade_date",
        "price_missing",
        ((prediction + null_rate) / 2).alias("probability"),
    )


def _is_among_last_days(fact: DataFrame, days: int) -> Column:
    return F.col("trade_date") > F.date_sub(max_subquery(fact, "trade_date"), days)


def _with_split_label(price_changes: DataFrame, valid_splits: DataFrame) -> DataFrame:
    """Add `has_split`, joining only the first split in each interval to avoid duplicate rows."""
    split_window = Window.partitionBy("sec_id").orderBy("split_date")
    splits = valid_splits.withColumn(
        "earlier_split", F.lag("split_date").over(split_window)
    )
    join_condition = F.expr(
        """step.sec_id = split.sec_id AND previous_date < split_date AND split_date <= trade_date
           AND (earlier_split > previous_date) IS NOT TRUE"""
    )
    return (
        price_changes.alias("step")
        .join(splits.alias("split"), join_condition, "left")
        .selectExpr("step.*", "split_date IS NOT NULL AS has_split")
    )


def _fit_probability_column(
    training: DataFrame, features: Sequence[str], label: str, untrained: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to `untrained` if either class has no examples. Identical examples are aggregated
    first, so training iterates over a small weighted table.
    """
    weighted_examples = materialize(
        training.groupBy(*features, F.col(label).cast("double").alias("label")).count()
    )
    if weighted_examples.select("label").distinct().count() < 2:
        log.warning(
            "No model is learned: the examples don't show both values of %s", label
        )
        return untrained
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(
        regParam=1e-4, maxIter=25, tol=1e-5, weightCol="count"
    ).fit(vectors)
    margin = F.lit(model.intercept)
    for name, weight in zip(features, model.coefficients):
        margin += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-margin))
