"""Will a company close higher the next trading day? A classifier on what is known after the close."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import event_instant, ratio_change
from marketlake.operators.equity import by_company
from marketlake.workspace import run_dir

FEATURES = ["return_1", "return_5", "above_average", "volatility", "volume_change", "day_move", "market_return", "buy_share", "shark_share"]


def tick_flows(ticks: DataFrame) -> DataFrame:
    """Per ticker and day, how one-sided the trading was and who traded, from ticks received by the day's end.

    ``buy_share`` runs from -1 (all sold down) to 1 (all bought up).
    """
    day_end = event_instant(F.date_add("trade_date", 1), F.lit("00:00:00"))
    known = ticks.where(F.col("received_at") < day_end).select("seq", "ticker", "trade_date", "orderType", "investorType", "volume").distinct()

    def volume(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("volume"))), F.lit(0))

    bought, sold = volume(F.col("orderType") == "Buy Up"), volume(F.col("orderType") == "Sell Down")
    return known.groupBy(F.col("ticker").alias("company"), F.col("trade_date").alias("date")).agg(
        F.try_divide(bought - sold, bought + sold).alias("buy_share"),
        F.try_divide(volume(F.col("investorType") == "SHARK"), F.sum("volume")).alias("shark_share"),
    )


def day_features(clean: DataFrame, flows: DataFrame) -> DataFrame:
    """What is known of each company after each day's close, and as ``rose`` (1 or 0) what the next bar brought.

    ``clean`` has one ``open``, ``close`` and ``volume`` per company and date. Measures that need more
    bars than there are, and days without ticks, count as 0, which is no move. ``rose`` and ``next_date``
    are NULL at a company's last bar.
    """
    w = by_company()
    month = w.rowsBetween(-19, 0)
    bars = clean.withColumn("return_1", ratio_change(F.col("close"), F.lag("close").over(w)))
    bars = bars.select(
        "company", "date", "return_1",
        ratio_change(F.col("close"), F.lag("close", 5).over(w)).alias("return_5"),
        ratio_change(F.col("close"), F.avg("close").over(month)).alias("above_average"),
        F.stddev_pop("return_1").over(month).alias("volatility"),
        F.ln(F.try_divide(F.col("volume") + 1, F.avg("volume").over(month) + 1)).alias("volume_change"),
        ratio_change(F.col("close"), F.col("open")).alias("day_move"),
        F.lead("date").over(w).alias("next_date"),
        (F.lead("close").over(w) > F.col("close")).cast("int").alias("rose"),
    )
    market = bars.groupBy("date").agg(F.avg("return_1").alias("market_return"))
    joined = bars.join(market, "date").join(flows, ["company", "date"], "left")
    # Rounded, so that a measure that never changes has no spread from rounding errors, which training would blow up.
    measures = [F.round(F.coalesce(F.col(c), F.lit(0.0)).cast("double"), 9).alias(c) for c in FEATURES]
    return joined.select("company", "date", "next_date", "rose", *measures)


def fit_direction(features: DataFrame, until: Column, penalty: float = 0.01) -> PipelineModel | None:
    """A logistic regression trained on the days whose next close was known by ``until``.

    None if those days hold only one outcome.
    """
    known = features.where((F.col("next_date") <= until) & F.col("rose").isNotNull())
    if known.select("rose").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="rose", regParam=penalty)]
    return Pipeline(stages=steps).fit(known)


def next_day_direction(clean: DataFrame, flows: DataFrame, train_share: float = 0.7) -> DataFrame:
    """For every bar the probability that the company's next close is higher, from a model of earlier days.

    The model learns from the first ``train_share`` of the span of dates, and only from days whose next close
    fell into it. ``held_out`` marks the later days, on which it can be judged by ``rose``. Without both
    outcomes to learn from, every score is 0.5.
    """
    spark = clean.sparkSession
    stored = run_dir(spark, "day_features")
    day_features(clean, flows).write.parquet(stored)
    features = spark.read.parquet(stored)
    first, last = features.agg(F.min("date"), F.max("date")).first()
    cut = F.lit(first + (last - first) * train_share if first else None).cast("date")
    model = fit_direction(features, cut)
    if model is None:
        scored = features.withColumn("score", F.lit(0.5))
    else:
        scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "company", "date", (F.col("date") > cut).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rose"
    )
