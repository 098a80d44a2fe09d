"""Bulk load, salt rotation, average payments and streams that resume, against what must hold for them."""

import shutil

from pyspark.sql import functions as F

from tandem.plans import cleanroom, feed, privacy
from tandem.sources.tables import Tables
from tandem.streaming import jobs


def test_bulk_load_changes_nothing(spark, sf001, scratch):
    want = Tables(spark, sf001).wallet_transactions
    got = feed.jsonl_bulk_load(spark, sf001, out=scratch).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert not [p for p in __import__("os").listdir(scratch) if p.startswith("staged")]


def test_rotation_keeps_the_overlap(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    row = cleanroom.salt_rotation_overlap(spark, root).first()
    assert row.overlap_before == row.overlap_after == cleanroom.overlap_size(spark, root).first()[0] >= 110


def test_average_payment_without_noise(spark, sf001):
    out = {r.account_tier: r for r in privacy.dp_average_payment(spark, sf001, epsilon=1e9, seed="fixed-seed").collect()}
    assert set(out) == {"Free", "Premium", "Business"}
    counts = {r.account_tier: r for r in privacy.dp_average_payment(spark, sf001, epsilon=1.0).collect()}
    for tier, r in out.items():
        assert abs(r.noisy_customers - round(r.noisy_customers)) < 1e-3 and 0 < r.noisy_average_payment < 1000
        assert abs(counts[tier].noisy_customers - r.noisy_customers) < 29.02


def test_default_streams_resume(spark, sf0001, tmp_path):
    """Two deliveries with a run after each: nothing is lost or repeated without a checkpoint argument."""
    users = Tables(spark, sf0001).shop_users
    halves = users.withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2)))
    table = tmp_path / "in" / "shop_users.parquet"
    table.mkdir(parents=True)
    for half in (0, 1):
        halves.where(F.col("half") == half).drop("half").coalesce(1).write.parquet(str(tmp_path / f"half{half}"))
        for file in (tmp_path / f"half{half}").glob("part-*.parquet"):
            shutil.copy(file, table / f"{half}.parquet")
        seen = jobs.stream_deidentified_users(spark, str(tmp_path / "in"))
    assert seen.count() == users.count()
