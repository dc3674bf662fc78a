"""Models learned from mark history: price anomalies and redemption risk.

Both are built on the per-bond, per-date reduction of the marks feed, so their training data
grows with the number of bond-weeks, not with the number of raw quotes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, shared_dir
from tidemark.functions.dates import days_before, lit_date
from tidemark.functions.text import bond_key, book_key
from tidemark.operators.history import feed_calendar
from tidemark.operators.snapshots import DATE
from tidemark.plans.series import mid_prices
from tidemark.sources.tables import load


def score_price_moves(
    marks: DataFrame,
    as_of: _dt.date,
    score_weeks: int = 8,
    z_limit: float = 4.0,
    revert_share: float = 0.5,
    min_history: int = 8,
) -> DataFrame:
    """Score each mark in the last ``score_weeks`` weeks against its bond's normal behaviour.

    Normal behaviour is learned per bond from its weekly returns before the scoring window: the
    mean and sample standard deviation (pooled over all bonds when a bond has fewer than
    ``min_history`` returns). A move more than ``z_limit`` deviations out is abnormal. An
    abnormal move that the next mark takes back by at least ``revert_share`` is a likely
    mis-record; an abnormal fall that holds is a likely loss event; an abnormal rise that holds is
    a repricing; an abnormal move with no later mark yet is unconfirmed. Dates on which the feed
    delivered conflicting prices are flagged as restated.
    """
    dated = marks.where(F.col(DATE) <= lit_date(as_of))
    prices = mid_prices(dated)
    w = Window.partitionBy("cusip").orderBy(DATE)
    rets = prices.select(
        "cusip", DATE, "mid_price",
        (F.try_divide(F.col("mid_price"), F.lag("mid_price").over(w)) - 1).alias("ret"),
        (F.try_divide(F.lead("mid_price").over(w), F.col("mid_price")) - 1).alias("next_ret"),
    ).where(F.col("ret").isNotNull())
    window_start = lit_date(days_before(as_of, 7 * score_weeks))
    train = rets.where(F.col(DATE) < window_start)
    per_bond = train.groupBy("cusip").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("ret").alias("_m"), F.stddev_samp("ret").alias("_s")
    )
    pooled = train.select(F.avg("ret").alias("pm"), F.stddev_samp("ret").alias("ps"))
    pm, ps = pooled.select("pm").scalar(), pooled.select("ps").scalar()
    restated = (
        dated.where(F.col("CUSIP").isNotNull() & F.col("MidPrice").isNotNull())
        .groupBy(bond_key("CUSIP").alias("cusip"), F.col(DATE))
        .agg((F.countDistinct("MidPrice") > 1).alias("restated"))
    )
    scored = rets.where(F.col(DATE) >= window_start).join(per_bond, "cusip", "left").join(restated, ["cusip", DATE], "left")
    enough = F.coalesce(F.col("n_train"), F.lit(0)) >= min_history
    mean = F.when(enough, F.col("_m")).otherwise(pm)
    std = F.greatest(F.when(enough, F.col("_s")).otherwise(ps), F.lit(1e-6))
    z = (F.col("ret") - mean) / std
    reverted = (1 + F.col("ret")) * (1 + F.col("next_ret")) - 1
    took_back = F.abs(reverted) <= F.abs(F.col("ret")) * (1 - revert_share)
    assessment = (
        F.when(F.abs(F.col("z_score")) < z_limit, F.lit("normal"))
        .when(F.col("next_ret").isNull(), F.lit("unconfirmed"))
        .when(took_back, F.lit("likely_error"))
        .when(F.col("ret") < 0, F.lit("loss_event"))
        .otherwise(F.lit("repricing"))
    )
    return (
        scored.withColumn("mean_return", mean)
        .withColumn("return_std", std)
        .withColumn("z_score", z)
        .select(
            "cusip", DATE, "mid_price", F.col("ret").alias("weekly_return"), F.col("next_ret").alias("next_return"),
            "mean_return", "return_std", "z_score",
            F.coalesce("restated", F.lit(False)).alias("restated"),
            assessment.alias("assessment"),
        )
    )


def price_anomaly_model(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recent marks scored as normal, likely errors, loss events, repricings or unconfirmed."""
    return score_price_moves(load(spark, tables_dir, "dealer_marks"), as_of)


FEATURES = [
    "weeks_quoted",
    "mid_price",
    "change_4w",
    "notional_ratio",
    "days_to_expiry",
    "expiry_known",
    "in_book",
    "gap_weeks",
]


def redemption_features(marks: DataFrame, instruments: DataFrame, terms: DataFrame, horizon_days: int = 28) -> DataFrame:
    """One row per bond and marked date with model features and the observed outcome.

    ``stopped`` is 1 when the bond has no mark after ``date + horizon_days``; it is NULL (not yet
    known) for dates within ``horizon_days`` of the feed's newest date.
    """
    named = marks.where(F.col("CUSIP").isNotNull())
    calendar = feed_calendar(marks)
    per_date = named.groupBy(bond_key("CUSIP").alias("cusip"), F.col(DATE)).agg(
        (F.sum("MidPrice").cast("double") / F.count("MidPrice")).alias("mid_price"),
        F.max("NotionalOutstanding").cast("double").alias("_notional"),
    ).join(F.broadcast(calendar), DATE)
    w = Window.partitionBy("cusip").orderBy(DATE)
    w_all = Window.partitionBy("cusip")
    last_feed = marks.select(F.max(DATE)).scalar()
    expiry = (
        instruments.select("ILSInstrumentID", book_key("CUSIP_ID").alias("cusip")).where(F.col("cusip").isNotNull())
        .join(terms.select("ILSInstrumentID", "ExpirationDate"), "ILSInstrumentID")
        .groupBy("cusip").agg(F.min("ExpirationDate").alias("_expiry"))
    )
    booked = instruments.select(book_key("CUSIP_ID").alias("cusip")).where(F.col("cusip").isNotNull()).distinct().withColumn("_b", F.lit(1.0))
    feats = (
        per_date.withColumn("weeks_quoted", F.row_number().over(w).cast("double"))
        .withColumn("change_4w", F.try_divide(F.col("mid_price"), F.lag("mid_price", 4).over(w)) - 1)
        .withColumn(
            "notional_ratio",
            F.try_divide(F.col("_notional"), F.first("_notional", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))),
        )
        .withColumn("gap_weeks", (F.col("date_idx") - F.lag("date_idx").over(w) - 1).cast("double"))
        .withColumn("_last", F.max(DATE).over(w_all))
        .join(expiry, "cusip", "left")
        .join(booked, "cusip", "left")
    )
    horizon_end = F.date_add(F.col(DATE), horizon_days)
    return feats.select(
        "cusip", DATE,
        "weeks_quoted",
        F.coalesce("mid_price", F.lit(100.0)).alias("mid_price"),
        F.coalesce("change_4w", F.lit(0.0)).alias("change_4w"),
        F.coalesce("notional_ratio", F.lit(1.0)).alias("notional_ratio"),
        F.coalesce(F.datediff("_expiry", DATE).cast("double"), F.lit(3650.0)).alias("days_to_expiry"),
        F.col("_expiry").isNotNull().cast("double").alias("expiry_known"),
        F.coalesce("_b", F.lit(0.0)).alias("in_book"),
        F.coalesce("gap_weeks", F.lit(0.0)).alias("gap_weeks"),
        F.when(horizon_end >= last_feed, F.lit(None).cast("double"))
        .otherwise((F.col("_last") <= horizon_end).cast("double")).alias("stopped"),
    )


def fit_redemption_model(train: DataFrame):
    """Logistic regression (distributed L-BFGS in Spark ML); features are standardised inside
    the optimiser, so no separate scaling pass is needed."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="stopped", maxIter=50, regParam=0.01, standardization=True),
        ]
    )
    return pipeline.fit(train)


def redemption_risk(
    marks: DataFrame, instruments: DataFrame, terms: DataFrame, as_of: _dt.date, horizon_days: int = 28
) -> DataFrame:
    """Probability that each bond quoted on the newest snapshot stops being quoted within the
    horizon, from a model trained on every earlier bond-date whose outcome is known."""
    dated = marks.where(F.col(DATE) <= lit_date(as_of))
    # Every optimiser pass and the scoring read the features: store them once.
    shared_dir(marks.sparkSession)
    data = redemption_features(dated, instruments, terms, horizon_days).checkpoint()
    known = data.where(F.col("stopped").isNotNull())
    dates = sorted(r[0] for r in known.select(DATE).distinct().collect())  # the calendar
    cut = 0.5
    if len(dates) > 4:
        held_from = lit_date(dates[len(dates) * 3 // 4])
        trial = fit_redemption_model(known.where(F.col(DATE) < held_from))
        cut = best_cut(trial.transform(known.where(F.col(DATE) >= held_from)).select(_stop_chance(), "stopped"))
    newest = dated.select(F.max(DATE)).scalar()
    scored = fit_redemption_model(known).transform(data.where(F.col(DATE) == newest))
    return scored.select("cusip", DATE, *FEATURES, _stop_chance(), (_stop_chance() >= cut).alias("predicted_stop"))


def _stop_chance() -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("probability")[1].alias("stop_probability")


def best_cut(scored: DataFrame) -> float:
    """The probability from which predicting a stop gives the best F1 on ``scored`` rows.

    Stops are rare, so few bonds reach one half; the cut balances missed against false alarms.
    """
    step = F.floor(F.col("stop_probability") * 1000).alias("step")
    steps = scored.groupBy(step).agg(F.count(F.lit(1)).alias("n"), F.sum("stopped").alias("stops")).collect()
    total = sum(r["stops"] for r in steps)
    best, cut, n, stops = 0.0, 0.5, 0, 0.0
    for r in sorted(steps, key=lambda r: -r["step"]):
        n, stops = n + r["n"], stops + r["stops"]
        if total and 2 * stops / (n + total) > best:
            best, cut = 2 * stops / (n + total), r["step"] / 1000
    return cut


def redemption_risk_model(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bonds on the newest marks snapshot with their four-week stop probability."""
    return redemption_risk(
        load(spark, tables_dir, "dealer_marks"), load(spark, tables_dir, "ilsdata"), load(spark, tables_dir, "ilsterms"), as_of
    )
