"""Clean-room rules: thresholds, join rules, previews and egress."""

import pytest
from pyspark.sql import functions as F

from tandem.operators.policy import (
    Policy,
    PolicyError,
    Shared,
    provider_users_policy,
    release,
    restricted_join,
    threshold_aggregate,
    transactions_policy,
)


def _units(spark, groups):
    """Rows (g, id, unit) with the given number of distinct units per group."""
    data = []
    for g, n in groups.items():
        data += [(g, i, f"u{g}-{i}") for i in range(n)]
    return spark.createDataFrame(data, "g string, id long, hashed_email string")


def _shared_accounts(df):
    return Shared(df.select("hashed_email", "g").distinct(), provider_users_policy())


def test_threshold_keeps_groups_from_110(spark):
    df = _units(spark, {"a": 109, "b": 110, "c": 111})
    own = df.select("id", "hashed_email")
    joined = restricted_join(own, _shared_accounts(df), "hashed_email")
    out = threshold_aggregate(joined, ["g"], {"n": F.count_distinct("id")}).df
    assert sorted((r.g, r.n) for r in out.collect()) == [("b", 110), ("c", 111)]


def test_threshold_counts_units_not_rows_or_ids(spark):
    many_rows = [("a", i, "one-unit") for i in range(500)]
    shared_ids = [("b", i, f"u{i % 109}") for i in range(110)]
    df = spark.createDataFrame(many_rows + shared_ids, "g string, id long, hashed_email string")
    joined = restricted_join(df.select("id", "hashed_email"), _shared_accounts(df), "hashed_email")
    assert threshold_aggregate(joined, ["g"], {"n": F.count_distinct("id")}).df.count() == 0


def test_threshold_cannot_be_lowered_but_can_be_raised(spark):
    df = _units(spark, {"a": 120})
    joined = restricted_join(df.select("id", "hashed_email"), _shared_accounts(df), "hashed_email")
    with pytest.raises(PolicyError):
        threshold_aggregate(joined, ["g"], {"n": F.count(F.lit(1))}, threshold=50)
    assert threshold_aggregate(joined, ["g"], {"n": F.count(F.lit(1))}, threshold=121).df.count() == 0


@pytest.mark.parametrize("agg", ["min", "max", "first", "collect_list"])
def test_single_person_aggregates_are_refused(spark, agg):
    df = _units(spark, {"a": 120})
    joined = restricted_join(df.select("id", "hashed_email"), _shared_accounts(df), "hashed_email")
    with pytest.raises(PolicyError):
        threshold_aggregate(joined, ["g"], {"x": getattr(F, agg)("id")})


def test_join_rules(spark):
    df = spark.createDataFrame([(1, "h", "Paris")], "id long, hashed_email string, city string")
    shared = Shared(df, provider_users_policy())
    with pytest.raises(PolicyError):
        restricted_join(df, shared, "city")
    with pytest.raises(PolicyError):
        restricted_join(df, shared, [])
    with pytest.raises(PolicyError):
        restricted_join(df, shared, "hashed_email", how="left")
    with pytest.raises(PolicyError):
        threshold_aggregate(shared, [], {"n": F.count(F.lit(1))})
    with pytest.raises(PolicyError):
        shared.rows()


def test_rows_of_thresholded_views_need_an_aggregate(spark):
    df = _units(spark, {"a": 3})
    joined = restricted_join(df.select("id", "hashed_email"), _shared_accounts(df), "hashed_email")
    with pytest.raises(PolicyError):
        release(joined)


def test_preview(spark):
    tx = spark.range(50).withColumnRenamed("id", "order_id")
    assert Shared(tx, transactions_policy()).preview(10).count() == 10
    assert Shared(tx, transactions_policy()).preview(1000).count() == 50
    with pytest.raises(PolicyError):
        Shared(tx, provider_users_policy()).preview(10)


def test_egress(spark, scratch):
    tx = spark.range(5).withColumnRenamed("id", "order_id")
    own = spark.range(5).withColumnRenamed("id", "order_id")
    closed = release(restricted_join(own, Shared(tx, transactions_policy()), "order_id"))
    with pytest.raises(PolicyError):
        closed.export(f"{scratch}/closed")
    import os

    assert not os.path.exists(f"{scratch}/closed")
    opened = release(restricted_join(own, Shared(tx, transactions_policy(allow_egress=True)), "order_id"))
    back = opened.export(f"{scratch}/open")
    assert sorted(r.order_id for r in back.collect()) == [0, 1, 2, 3, 4]
    back = opened.export(f"{scratch}/open", fmt="json")
    assert back.count() == 5


def test_policy_needs_unit_with_threshold():
    with pytest.raises(ValueError):
        Policy("x", threshold=5)
