"""The privacy budget holds across runs and jobs; private medians stay within their error."""

import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tandem.operators.dp import noisy_medians
from tandem.operators.ledger import PrivacyLedger
from tandem.plans import privacy


def test_ten_tenths_fit_a_budget_of_one(spark, scratch):
    book = PrivacyLedger(spark, f"{scratch}/ledger", 1)
    assert [book.spend("q", 0.1) for _ in range(11)] == [True] * 10 + [False]
    again = PrivacyLedger(spark, f"{scratch}/ledger", 1)
    assert again.spent() == 1 and not again.spend("q", "0.000001")


def test_jobs_at_once_never_overspend(spark, scratch):
    def job(i):
        return PrivacyLedger(spark, f"{scratch}/ledger", 2, attempts=20, pause=0.05).spend(f"q{i}", 0.5)

    with ThreadPoolExecutor(12) as pool:
        released = sum(pool.map(job, range(24)))
    assert released == 4 and PrivacyLedger(spark, f"{scratch}/ledger", 2).spent() == Decimal(2)


@pytest.mark.parametrize("epsilon", [0, -1, "nan"])
def test_bad_epsilons_are_refused(spark, scratch, epsilon):
    with pytest.raises(ValueError):
        PrivacyLedger(spark, f"{scratch}/ledger", 1).spend("q", epsilon)


def test_releases_within_the_budget(spark, sf0001, scratch):
    run = lambda: privacy.budgeted_releases(spark, sf0001, ledger=f"{scratch}/ledger", output=f"{scratch}/out").collect()
    assert [tuple(r)[2:] for r in run()] == [(1.0, "released", 1.0), (1.0, "released", 2.0), (1.5, "refused", 2.0),
                                            (1.0, "released", 3.0), (0.5, "refused", 3.0)]
    assert sorted(os.listdir(f"{scratch}/out")) == ["request_no=1", "request_no=2", "request_no=4"]
    assert spark.read.parquet(f"{scratch}/out/request_no=4/dp_aggregate").count() > 5
    assert {r.status for r in run()} == {"refused"}


@pytest.mark.parametrize("epsilon", [0.5, 5.0])
def test_medians_stay_within_their_error(spark, epsilon):
    units = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("g"), (F.pow(F.col("id") / 3000, 3) * 1200).alias("v"))
    groups = spark.createDataFrame([("a",), ("b",), ("none",)], "g string")
    values = {g: [r.v for r in units.where(F.col("g") == g).collect()] for g in ("a", "b", "none")}
    for seed in range(5):
        rows = noisy_medians(units, groups, "g", "v", (0, 1000), epsilon, f"s{seed}").collect()
        assert {r.g for r in rows} == set(values)
        for r in rows:
            m, own = r.noisy_median, [min(max(v, 0), 1000) for v in values[r.g]]
            least = len(own) / 2 - 50 / epsilon
            assert 0 <= m <= 1000 and sum(v <= m + 1 for v in own) >= least and sum(v >= m - 1 for v in own) >= least


def test_median_payments(spark, sf001):
    rows = privacy.dp_median_payment(spark, sf001).collect()
    assert {r.account_tier for r in rows} == {"Free", "Premium", "Business"}
    fresh = privacy.dp_median_payment(spark, sf001, epsilon=0.01).collect()
    assert sorted(rows) != sorted(fresh)
