"""Sketch-based estimates against exact answers, and the two learned models."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import marks
from tidemark.functions.text import bond_key
from tidemark.plans import feeds, models
from tidemark.schemas import FEEDS


def test_distinct_bond_estimates_within_five_percent(spark, sf001):
    est = {(r.feed, r.DateOfIndication): r.bonds_estimate for r in feeds.approx_distinct_bonds_by_date(spark, sf001).collect()}
    for name in FEEDS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).where(F.col("CUSIP").isNotNull())
        exact = df.groupBy("DateOfIndication").agg(F.countDistinct(bond_key("CUSIP")).alias("n")).collect()
        for r in exact:
            assert abs(est[(name, r.DateOfIndication)] - r.n) <= 0.05 * r.n


def test_price_quantiles_within_one_percent(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "dealer_marks.parquet")).where(F.col("MidPrice").isNotNull())
    by_date = {}
    for r in df.select("DateOfIndication", "MidPrice").collect():
        by_date.setdefault(r.DateOfIndication, []).append(float(r.MidPrice))
    for r in feeds.approx_price_quantiles_by_date(spark, sf001).collect():
        values = sorted(by_date[r.DateOfIndication])
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            k = next(i for i in range(len(values)) if (i + 1) / len(values) >= q)
            assert abs(got - values[k]) <= 0.01 * abs(values[k])


def test_heavy_bonds_cover_every_one_percent_bond(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "dealer_marks.parquet"))
    total = df.count()
    exact = {r.k: r.n / total for r in df.where(F.col("CUSIP").isNotNull()).groupBy(bond_key("CUSIP").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.cusip: r.row_share for r in feeds.approx_heavy_quoted_bonds(spark, sf001).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(s - exact[k]) <= 0.1 * exact[k] for k, s in got.items())


def _weekly(spark, series):
    """Made-up weekly mark history: {cusip: [price, ...]} ending on 2024-06-28."""
    end = dt.date(2024, 6, 28)
    rows = []
    for cusip, prices in series.items():
        for i, p in enumerate(prices):
            day = end - dt.timedelta(days=7 * (len(prices) - 1 - i))
            rows.append((cusip, day, Decimal("1000"), Decimal(str(p)), Decimal("5")))
    return marks(spark, rows)


def test_anomaly_model_separates_errors_from_losses(spark):
    calm = [100 + 0.1 * ((i * 7) % 5 - 2) for i in range(40)]
    spike = calm[:-4] + [100.0, 70.0, 100.1, 100.0]
    loss = calm[:-4] + [100.0, 60.0, 59.8, 60.1]
    scored = models.score_price_moves(_weekly(spark, {"CALM": calm, "SPIKE": spike, "LOSS": loss}), dt.date(2024, 6, 28))
    seen = {(r.cusip, r.assessment) for r in scored.collect()}
    assert ("SPIKE", "likely_error") in seen
    assert ("LOSS", "loss_event") in seen
    assert {a for c, a in seen if c == "CALM"} == {"normal"}


def test_redemption_model_beats_chance_on_held_out_weeks(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    m = spark.read.parquet(os.path.join(sf001, "dealer_marks.parquet"))
    i = spark.read.parquet(os.path.join(sf001, "ilsdata.parquet"))
    t = spark.read.parquet(os.path.join(sf001, "ilsterms.parquet"))
    data = models.redemption_features(m, i, t).where(F.col("stopped").isNotNull())
    cut = dt.date(2024, 3, 1)
    model = models.fit_redemption_model(data.where(F.col("DateOfIndication") < cut))
    held_out = model.transform(data.where(F.col("DateOfIndication") >= cut))
    if held_out.select("stopped").distinct().count() < 2:
        pytest.skip("held-out weeks have one outcome only")
    auc = BinaryClassificationEvaluator(labelCol="stopped", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.6
