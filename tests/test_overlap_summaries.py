"""Shared customers with totals and by days, against plain counts."""

from collections import Counter

import pytest

from tandem.operators.policy import PolicyError
from tandem.plans import cleanroom


def latest_users(spark, root):
    latest = {}
    for r in spark.read.parquet(f"{root}/shop_users.parquet").collect():
        if r.id not in latest or r.created_at > latest[r.id].created_at:
            latest[r.id] = r
    return latest


def test_shown_totals_are_exact_and_small_groups_hidden(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = cleanroom.shared_customers_with_totals(spark, root).collect()
    country, tier = {}, {}
    for i, r in sorted(latest_users(spark, root).items()):
        country.setdefault(r.email, r.country)
    for r in spark.read.parquet(f"{root}/wallet_users.parquet").orderBy("provider_user_id").collect():
        tier.setdefault(r.email, r.account_tier)
    counts = Counter()
    for email in set(country) & set(tier) - {None}:
        for key in (("all", None, None), ("country", country[email], None), ("tier", None, tier[email]), ("cell", country[email], tier[email])):
            counts[key] += 1
    assert {r[:3] for r in rows} == set(counts)
    assert all(r.customers in (None, counts[r[:3]]) for r in rows)
    assert all(r.customers is None for r in rows if counts[r[:3]] < 110)
    assert any(r.customers for r in rows if r.level == "cell") and any(r.customers is None for r in rows)


def test_days_are_answered_from_summaries(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    questions = {"two": ["2025-09-23", "2025-09-24", "2025-09-23"], "month": cleanroom.DAY_SETS["month"], "none": []}
    found = {(r.question, r.account_tier): r.shared_customers for r in cleanroom.overlap_for_any_days(spark, root, questions=questions, store=scratch + "/days").collect()}
    users = latest_users(spark, root)
    days = {}
    for r in spark.read.parquet(f"{root}/shop_orders.parquet").selectExpr("user_id", "cast(to_date(created_at) as string) day").distinct().collect():
        if r.user_id in users:
            days.setdefault(users[r.user_id].email, set()).add(r.day)
    exact = {}
    for r in spark.read.parquet(f"{root}/wallet_users.parquet").collect():
        for name, asked in questions.items():
            if r.email and days.get(r.email, set()) & set(asked):
                exact.setdefault((name, r.account_tier), set()).add(r.email)
    assert found == {key: len(emails) for key, emails in exact.items() if len(emails) >= 110}
    assert len({name for name, _ in found}) == 2


def test_rules_are_kept(spark, sf0001, scratch):
    with pytest.raises(PolicyError):
        cleanroom.overlap_for_any_days(spark, sf0001, store=scratch + "/days", allow_egress=False)
    for job in (cleanroom.overlap_for_any_days, cleanroom.shared_customers_with_totals):
        with pytest.raises(PolicyError):
            job(spark, sf0001, threshold=109)
