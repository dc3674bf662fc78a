"""A bond holding a third of the marks: the book-feed join is split, per-bond work is partial."""

import datetime as dt

import pytest

from frames import D, T0, marks, simple_book
from tidemark.plans.book import active_book
from tidemark.plans.quotes import RECENT_ORDER, latest_recent

AS_OF = dt.date(2024, 6, 28)

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_feed(spark, n_other=200, hot_share=3):
    """Made-up snapshot in which bond HOT0000001 holds a third of the rows."""
    others = [(f"B{i:08d}", AS_OF, D("5.0000"), D("100"), D("5"), T0) for i in range(n_other)]
    hot = [("HOT0000001", AS_OF, D(str(i % 7)), D("100"), D("5"), T0 + dt.timedelta(seconds=i)) for i in range(n_other // (hot_share - 1))]
    # Spread over many input tasks, as a real feed's files are: a skewed shuffle partition can
    # only be split along the map outputs that fed it.
    return marks(spark, others + hot).repartition(8)


def _skew_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin(skew=true)")


def test_hot_sponsor_join_is_split(skew_session):
    # Every instrument of this made-up book belongs to sponsor 1.
    spark = skew_session
    cusips = [f"B{i:08d}" for i in range(300)]
    book = active_book(*simple_book(spark, cusips))
    assert len(book.collect()) == 300
    assert _skew_joins(book) >= 1


def test_hot_bond_join_is_split(skew_session):
    spark = skew_session
    from tidemark.operators.reconcile import reconcile
    from tidemark.plans.book import BOOK

    cusips = ["HOT0000001"] + [f"B{i:08d}" for i in range(200)]
    book = spark.createDataFrame(
        [(1, "Alpha Re", n, f"Cat Re {n}", AS_OF, AS_OF, D("5.0000"), D("5.0000"), c) for n, c in enumerate(cusips)],
        "SponsorID long, Sponsor string, ILSInstrumentID long, ILSName string, InceptionDate date, ExpirationDate date, "
        "PrincipalAmount decimal(19,4), PercentAnnualSpread decimal(9,4), CUSIP_ID string",
    )
    out = reconcile(book, _hot_feed(spark), "CUSIP_ID", "CUSIP", "PrincipalAmount", "NotionalOutstanding", BOOK)
    assert len(out.collect()) == sum(1 for i in range(100) if i % 7 != 5)
    assert _skew_joins(out) == 1


def test_hot_bond_is_reduced_before_the_shuffle(skew_session):
    spark = skew_session
    out = latest_recent(_hot_feed(spark), RECENT_ORDER["dealer_marks"], AS_OF)
    assert out.where("CUSIP = 'HOT0000001'").count() == 1
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")


def test_feeds_are_not_shuffled_to_find_repeated_rows(skew_session, monkeypatch):
    """Only the hashes of repeated rows travel; a list too long for that gives the same rows."""
    from tidemark.plans import feeds

    feed = _hot_feed(skew_session)
    twice = feed.union(feed.where("CUSIP = 'HOT0000001'"))
    groups = feeds.repeated_rows(twice)
    assert "SortMergeJoin" not in groups._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(tuple, groups.collect()), key=str)
    assert len(rows) == 100 and all(r[-1] == 2 for r in rows)
    monkeypatch.setattr(feeds, "MAX_SHARED_HASHES", 0)
    assert sorted(map(tuple, feeds.repeated_rows(twice).collect()), key=str) == rows


def test_revisions_use_more_tasks_for_more_parts(skew_session):
    """Whole rows are aggregated only after they are dealt to tasks whose number follows the feed's parts."""
    from tidemark.plans.revisions import change_revisions

    plan = change_revisions(_hot_feed(skew_session))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 32), REPARTITION_BY_NUM") == 2
