"""The refresh adds the feed's payments once and answers from all payments together."""

import os

import pytest
from pyspark.sql import functions as F

from tandem.functions.time import SEPTEMBER
from tandem.operators.policy import PolicyError
from tandem.plans import cleanroom
from tandem.plans.feed import feed_quarantine, provider_feed_load
from tandem.plans.use_cases import merge_payments, partnership_refresh
from tandem.sources.feed import PAYMENTS_SCHEMA
from tandem.sources.tables import Tables

from .reference import rows


def test_recorded_payment_wins_and_counts_once(spark):
    pay = lambda number, amount: (number, 1, 2, amount, None, None)
    recorded = spark.createDataFrame([pay("a", 1.0), pay("a", 1.0), pay("b", 2.0)], PAYMENTS_SCHEMA)
    loaded = spark.createDataFrame([pay("b", 9.0), pay("c", 3.0)], PAYMENTS_SCHEMA)
    merged = merge_payments(recorded, loaded)
    assert {(r.transaction_id, r.transaction_amount) for r in merged.collect()} == {("a", 1.0), ("b", 2.0), ("c", 3.0)}
    assert merged.count() == 3


def test_refresh_answers_from_all_payments(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"  # where groups reach the threshold
    first = rows(partnership_refresh(spark, root, out=f"{scratch}/refresh").collect())
    assert first == rows(partnership_refresh(spark, root, out=f"{scratch}/refresh").collect())

    # The same questions over a folder that holds all payments as its own table.
    os.mkdir(f"{scratch}/all")
    for name in ("shop_users", "shop_orders", "wallet_users"):
        os.symlink(f"{root}/{name}.parquet", f"{scratch}/all/{name}.parquet")
    known = Tables(spark, root).wallet_transactions
    fed = provider_feed_load(spark, root, out=f"{scratch}/feed")
    fresh = fed.join(known, "transaction_id", "left_anti")
    assert fresh.count() > 0
    known.unionByName(fresh).write.parquet(f"{scratch}/all/wallet_transactions.parquet")
    tiers = cleanroom.customer_segmentation(spark, f"{scratch}/all", range=SEPTEMBER)
    orders = cleanroom.transaction_verification(spark, f"{scratch}/all", range=SEPTEMBER).count()
    want = rows(tiers.select(F.lit("customer_segmentation"), "account_tier", "number_of_customers", "average_order_value").collect())
    assert want and [r for r in first if r[0] == "customer_segmentation"] == want
    assert ("transaction_verification", None, orders, None) in first
    assert orders > cleanroom.transaction_verification(spark, root, range=SEPTEMBER).count()
    bad = spark.read.parquet(f"{scratch}/refresh/quarantine")
    assert rows(bad.collect()) == rows(feed_quarantine(spark, root, out=f"{scratch}/feed").collect())


def test_low_threshold_is_refused(spark, sf0001, scratch):
    with pytest.raises(PolicyError):
        partnership_refresh(spark, sf0001, threshold=109, out=scratch)


def test_empty_feed_loads_as_an_empty_table(spark, sf0001, scratch):
    feed = Tables(spark, sf0001).wallet_feed.limit(0)
    feed.write.parquet(f"{scratch}/in/wallet_feed.parquet")
    assert provider_feed_load(spark, f"{scratch}/in", out=f"{scratch}/out").isEmpty()
    assert feed_quarantine(spark, f"{scratch}/in", out=f"{scratch}/out").isEmpty()
