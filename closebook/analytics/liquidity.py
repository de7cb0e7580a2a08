"""Trading activity metrics and liquidity segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.numbers import total
from closebook.functions.utc import month_start
from closebook.operators.ranking import with_descending_rank
from closebook.operators.scratch import materialize

ACTIVITY_FEATURES = ("log_trades", "log_turnover", "idle_share")


def aggregate_monthly_trading(raw_history: DataFrame) -> DataFrame:
    """Drop exact duplicates, aggregate by ticker, board and month, and rank by trade count."""

    def count_distinct_days(condition: str) -> Column:
        # A bitmap with one bit per day of the month counts distinct days without an extra shuffle.
        return F.expr(
            f"bigint(bit_count(bit_or(IF({condition}, shiftleft(1L, day(dt)), 0))))"
        )

    monthly_totals = (
        raw_history.filter("secid IS NOT NULL")
        .distinct()
        .groupBy("board", F.col("secid").alias("sec_id"), month_start("dt"))
        .agg(
            count_distinct_days("true").alias("days"),
            count_distinct_days("volume > 0").alias("traded_days"),
            count_distinct_days("legalcloseprice IS NOT NULL").alias("priced_days"),
            total("numtrades").alias("trades"),
            total("tradevalue").alias("turnover"),
        )
    )
    return with_descending_rank(
        materialize(monthly_totals), ["board", "month_start"], "trades", "trades_rank"
    )


def compute_activity_features(raw_history: DataFrame) -> DataFrame:
    """Compute the `ACTIVITY_FEATURES` per ticker, treating null and negative amounts as 0."""

    def clamp_non_negative(column: str) -> Column:
        return F.greatest(column, F.lit(0.0))

    return (
        raw_history.filter("secid IS NOT NULL")
        .groupBy(F.col("secid").alias("sec_id"))
        .agg(
            F.log1p(F.avg(clamp_non_negative("numtrades"))).alias("log_trades"),
            F.log1p(F.avg(clamp_non_negative("tradevalue"))).alias("log_turnover"),
            F.avg((clamp_non_negative("volume") == 0).cast("double")).alias(
                "idle_share"
            ),
        )
    )


def with_liquidity_segments(
    securities: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a `segment` column by running k-means on the standardized activity features.

    Segments are numbered from least to most traded.
    """
    securities = materialize(securities)
    # Spark's k-means fails with fewer than two distinct points.
    if securities.select(*ACTIVITY_FEATURES).distinct().count() < 2:
        return securities.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(ACTIVITY_FEATURES), outputCol="unscaled")
    vectors = assembler.transform(securities)
    scaler = StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
    scaled = scaler.fit(vectors).transform(vectors)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    clustered = kmeans.fit(scaled).transform(scaled)

    means = (
        clustered.groupBy("cluster").agg(F.avg("log_trades").alias("mean")).collect()
    )
    cluster_order = [
        row.cluster for row in sorted(means, key=lambda row: (row.mean, row.cluster))
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("cluster")) - 1
    return clustered.select(*securities.columns, segment.cast("int").alias("segment"))
