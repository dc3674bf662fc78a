"""Filter operators, parameterised SQL, and per-feed plans."""

import datetime as dt

from frames import D, marks
from tidemark.operators import filters
from tidemark.sources.tables import for_each_feed, query_as_of

AS_OF = dt.date(2024, 6, 28)


def test_quoted_number_matches_int_column(spark):
    df = spark.createDataFrame([(1, "Bound "), (2, "bound"), (None, "On Hold")], "seq int, status string")
    assert filters.where_equal(df, {"seq": "1"}).count() == 1
    assert filters.where_equal(df, {"status": "BOUND"}).count() == 2
    assert filters.where_in(df, "status", ["on hold"]).count() == 1


def test_soft_delete_missing_and_differs(spark):
    df = spark.createDataFrame([(0, None, 1, 1), (1, "", 1, 2), (None, None, None, 2)], "flag int, id string, a int, b int")
    assert filters.not_deleted(df, "flag").count() == 1
    assert filters.where_missing(df, "id").count() == 2
    assert filters.where_differs(df, "a", "b").count() == 1


def test_exclude_containing_drops_nulls_and_substrings(spark):
    df = spark.createDataFrame([("Greatest Re",), ("Alpha",), (None,), ("PROTEST",)], "name string")
    assert [r.name for r in filters.exclude_containing(df, {"name": ["test"]}).collect()] == ["Alpha"]


def test_recent_keeps_under_limit_and_future(spark):
    df = marks(spark, [("A", AS_OF - dt.timedelta(days=d), None, D("1"), D("1")) for d in (-1, 0, 99, 100)])
    assert filters.recent(df, "DateOfIndication", AS_OF).count() == 3


def test_query_as_of_binds_the_run_date(spark):
    marks(spark, [("A", AS_OF, None, D("1"), D("1")), ("B", dt.date(2024, 7, 5), None, D("1"), D("1"))]).createOrReplaceTempView("m")
    assert query_as_of(spark, "SELECT * FROM m WHERE DateOfIndication <= :as_of", AS_OF).count() == 1


def test_for_each_feed_keeps_results_by_name(spark):
    a = marks(spark, [("A", AS_OF, None, D("1"), D("1"))])
    out = for_each_feed({"x": a, "y": a.limit(0)}, lambda df: df.select("CUSIP"))
    assert list(out) == ["x", "y"] and out["x"].count() == 1 and out["y"].count() == 0


def test_cluster_settings_scale_with_input():
    from tidemark.config import cluster_settings

    small = cluster_settings(1 << 30, 8)
    large = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
