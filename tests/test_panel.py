"""The mid-price panel against a pandas pivot of the same marks (brute force)."""

import datetime as dt
import math
import os

import pandas as pd

from tidemark.plans.series import weekly_mid_price_panel


def test_panel_matches_pandas_pivot(spark, sf001):
    marks = pd.read_parquet(os.path.join(sf001, "dealer_marks.parquet"))
    marks = marks[marks.CUSIP.notna() & marks.MidPrice.notna() & (marks.DateOfIndication <= dt.date(2024, 6, 28))]
    marks = marks.assign(cusip=marks.CUSIP.str.rstrip(" ").str.upper(), price=marks.MidPrice.astype(float))
    want = marks.pivot_table(index="cusip", columns="DateOfIndication", values="price", aggfunc="mean")
    got = weekly_mid_price_panel(spark, sf001).toPandas().set_index("cusip")
    assert sorted(got.index) == sorted(want.index)
    assert list(got.columns) == [d.isoformat() for d in sorted(want.columns)]
    for d in want.columns:
        for cusip, value in want[d].items():
            other = got.at[cusip, d.isoformat()]
            assert (math.isnan(value) and pd.isna(other)) or abs(other - value) <= 1e-9 * abs(value)
