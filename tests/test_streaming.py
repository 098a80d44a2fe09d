"""Streaming jobs: final results equal the batch jobs, restarts lose and repeat nothing."""

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tandem.plans import cleanroom, feed, governance, identity
from tandem.streaming import jobs

from .reference import rows

STATIC = ("shop_users", "shop_orders", "shop_order_items", "wallet_users", "reader_grants", "column_tags")


def _landing(spark, root, scratch, table, order_by, parts):
    """A copy of the root where `table` is a folder of `parts` files in arrival order."""
    land = os.path.join(scratch, "land")
    for name in STATIC:
        if name == table:
            continue
        spark.read.parquet(f"{root}/{name}.parquet").write.mode("overwrite").parquet(f"{land}/{name}.parquet")
    df = spark.read.parquet(f"{root}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    chunks = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    return land, chunks


def _deliver(chunk, land, table, i):
    chunk.coalesce(1).write.mode("overwrite").parquet(f"{land}/_incoming/{i}")
    src = f"{land}/_incoming/{i}"
    os.makedirs(f"{land}/{table}.parquet", exist_ok=True)
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), f"{land}/{table}.parquet/part-{i:03d}-{name}")


def test_feed_stream_restart_equals_batch_load(spark, sf001, scratch):
    land, chunks = _landing(spark, sf001, scratch, "wallet_feed", ["received_at", "feed_file", "line_no"], 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        _deliver(chunks[i], land, "wallet_feed", i)
    jobs.stream_feed_load(spark, land, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    for i in range(2, 4):
        _deliver(chunks[i], land, "wallet_feed", i)
    got = jobs.stream_feed_load(spark, land, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    expected = feed.provider_feed_load(spark, sf001, out=f"{scratch}/batch")
    assert rows(got.collect()) == rows(expected.collect())
    bad = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert rows(bad.collect()) == rows(spark.read.parquet(f"{scratch}/batch/quarantine").collect())


def test_feed_stream_keeps_the_first_loaded_copy(spark, scratch):
    """Made-up feed lines: copies of a payment within a batch and in a later one, which was received earlier."""
    def deliver(i, *lines):
        rows = [("f", n, datetime.datetime(2024, 9, day), f'{{"transaction_id": "{key}", "order_id": {order}, "provider_user_id": 1}}')
                for n, day, key, order in lines]
        land = spark.createDataFrame(rows, "feed_file string, line_no long, received_at timestamp, line string")
        _deliver(land, f"{scratch}/land", "wallet_feed", i)
        got = jobs.stream_feed_load(spark, f"{scratch}/land", out=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
        return sorted((r.transaction_id, r.order_id) for r in got.collect())

    assert deliver(0, (1, 3, "a", 10), (2, 2, "a", 11), (3, 2, "a", 12), (4, 5, "b", 20)) == [("a", 11), ("b", 20)]
    assert deliver(1, (5, 1, "a", 13), (6, 6, "c", 30), (7, 6, "b", 20)) == [("a", 11), ("b", 20), ("c", 30)]
    assert deliver(2, (8, 7, "c", 31)) == [("a", 11), ("b", 20), ("c", 30)]


def test_segmentation_stream_restart_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    land, chunks = _landing(spark, root, scratch, "wallet_transactions", ["transaction_timestamp"], 3)
    # Deliver some payments twice, in a later file.
    out, ckpt = f"{scratch}/seg", f"{scratch}/seg-ckpt"
    _deliver(chunks[0], land, "wallet_transactions", 0)
    first = jobs.stream_customer_segmentation(spark, land, out=out, checkpoint=ckpt)
    _deliver(chunks[1].unionByName(chunks[0].limit(50)), land, "wallet_transactions", 1)
    _deliver(chunks[2], land, "wallet_transactions", 2)
    final = jobs.stream_customer_segmentation(spark, land, out=out, checkpoint=ckpt)
    batch = cleanroom.customer_segmentation(spark, root)
    assert rows(final.collect()) == rows(batch.collect())
    assert len(first.collect()) <= len(final.collect())


def test_order_overlap_stream_emits_each_order_once(spark, sf001, scratch):
    land, chunks = _landing(spark, sf001, scratch, "wallet_transactions", ["transaction_timestamp"], 3)
    out, ckpt = f"{scratch}/ov", f"{scratch}/ov-ckpt"
    for i, chunk in enumerate(chunks):
        _deliver(chunk, land, "wallet_transactions", i)
        got = jobs.stream_order_overlap(spark, land, out=out, checkpoint=ckpt)
    ids = [r.order_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.order_id for r in cleanroom.transaction_verification(spark, sf001).collect())


def test_record_streams_equal_batch_views(spark, sf001, scratch):
    land, chunks = _landing(spark, sf001, scratch, "shop_users", ["created_at"], 2)
    _deliver(chunks[0], land, "shop_users", 0)
    d_out, d_ck, m_out, m_ck = (f"{scratch}/{x}" for x in ("d", "dc", "m", "mc"))
    jobs.stream_deidentified_users(spark, land, out=d_out, checkpoint=d_ck)
    jobs.stream_masked_users(spark, land, out=m_out, checkpoint=m_ck)
    _deliver(chunks[1], land, "shop_users", 1)
    de = jobs.stream_deidentified_users(spark, land, out=d_out, checkpoint=d_ck)
    ma = jobs.stream_masked_users(spark, land, out=m_out, checkpoint=m_ck)
    assert rows(de.collect()) == rows(identity.deidentified_view(spark, sf001).collect())
    assert rows(ma.collect()) == rows(governance.mask_columns_by_role(spark, sf001).collect())


def test_streamed_quarantine_equals_batch_quarantine(spark, sf001, scratch):
    got = jobs.stream_feed_quarantine(spark, sf001, out=f"{scratch}/q", checkpoint=f"{scratch}/q-ckpt")
    expected = feed.feed_quarantine(spark, sf001, out=f"{scratch}/qb")
    assert rows(got.collect()) == rows(expected.collect())
