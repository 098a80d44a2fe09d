"""Snapshots, live-order totals, newest-record selection and exact sampling."""

import datetime as dt

from pyspark.sql import functions as F

from tandem.functions.time import TimeRange
from tandem.operators.sampling import dense_ids, exact_sample, global_rank
from tandem.functions.draws import draw
from tandem.operators.snapshot import base_order_totals, exclude_status, in_range, latest_per_key

UTC = dt.timezone.utc
DAY = TimeRange("2025-09-23", "2025-09-24")


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_range_keeps_midnight_and_last_microsecond(spark):
    df = spark.createDataFrame(
        [(1, ts(2025, 9, 23)), (2, ts(2025, 9, 23, 23, 59, 59, 999999)), (3, ts(2025, 9, 24)), (4, None)],
        "order_id long, created_at timestamp",
    )
    assert sorted(r.order_id for r in in_range(df, DAY).collect()) == [1, 2]


def test_range_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1, ts(2025, 9, 23, 0, 30)), (2, ts(2025, 9, 22, 23, 30))],
                               "order_id long, created_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = [r.order_id for r in in_range(df, DAY).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert kept == [1]


def test_dead_statuses_and_null_are_dropped_exactly(spark):
    df = spark.createDataFrame(
        [("Complete",), ("Cancelled",), ("Returned",), (None,), ("cancelled",), ("Returned ",)], "status string"
    )
    assert sorted(r.status for r in exclude_status(df).collect()) == ["Complete", "Returned ", "cancelled"]


def test_latest_per_key_newest_and_stable_tie(spark):
    df = spark.createDataFrame(
        [(1, "old", ts(2024, 1, 1)), (1, "new", ts(2025, 1, 1)), (2, "b", ts(2025, 1, 1)), (2, "a", ts(2025, 1, 1)),
         (3, "x", None)],
        "id long, city string, created_at timestamp",
    )
    got = {r.id: r.city for r in latest_per_key(df).collect()}
    assert got == {1: "new", 2: "a", 3: "x"}
    again = {r.id: r.city for r in latest_per_key(df.repartition(3)).collect()}
    assert again == got


def test_order_totals_drop_orders_without_items_or_user(spark):
    orders = spark.createDataFrame(
        [(10, 1, "Complete", ts(2025, 9, 23, 1)), (11, 1, "Complete", ts(2025, 9, 23, 2)),
         (12, 99, "Complete", ts(2025, 9, 23, 3)), (13, 1, "Shipped", ts(2025, 9, 23, 4)),
         (14, 1, "Cancelled", ts(2025, 9, 23, 5))],
        "order_id long, user_id long, status string, created_at timestamp",
    )
    items = spark.createDataFrame(
        [(100, 10, 1.10), (100, 10, 1.10), (101, 10, 2.20), (102, 12, 5.0), (103, 13, None), (104, 14, 3.0)],
        "id long, order_id long, sale_price double",
    )
    users = spark.createDataFrame(
        [(1, "a@example.com", "old", ts(2020, 1, 1)), (1, "a@example.com", "new", ts(2021, 1, 1))],
        "id long, email string, city string, created_at timestamp",
    )
    got = {r.order_id: (r.total_price, r.city) for r in base_order_totals(orders, items, users, DAY).collect()}
    # 11 has no items, 12 no customer record, 14 is cancelled; 13 has only a NULL price.
    assert got == {10: (3.30, "new"), 13: (None, "new")}


def test_exact_sample_sizes(spark):
    for n, k in [(0, 0), (1, 0), (7, 3), (8, 4), (1001, 500)]:
        df = spark.range(n).withColumnRenamed("id", "order_id")
        assert exact_sample(df, "order_id").count() == k


def test_exact_sample_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "order_id")
    a = {r.order_id for r in exact_sample(df, "order_id", seed=7).collect()}
    b = {r.order_id for r in exact_sample(df.repartition(13), "order_id", seed=7).collect()}
    c = {r.order_id for r in exact_sample(df, "order_id", seed=8).collect()}
    assert a == b and len(a) == 2500 and a != c


def test_exact_sample_is_roughly_uniform(spark):
    df = spark.range(20000).withColumnRenamed("id", "order_id")
    picked = exact_sample(df, "order_id", seed=3)
    low = picked.where(F.col("order_id") < 10000).count()
    assert abs(low - 5000) < 300


def test_global_rank_is_a_permutation(spark):
    df = spark.range(3000).withColumn("k", F.col("id") * 7)
    ranked = global_rank(df, draw("t", "k", 1), "k", bits=4)
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, 3001))


def test_dense_ids_are_gap_free_and_repeatable(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "email string")
    ids = {r.email: r.dense_id for r in dense_ids(df, "email", seed=1).collect()}
    assert sorted(ids.values()) == [1, 2, 3] and set(ids) == {"a", "b", "c"}
    assert ids == {r.email: r.dense_id for r in dense_ids(df.repartition(4), "email", seed=1).collect()}
