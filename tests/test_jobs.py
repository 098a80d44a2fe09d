"""Job-level laws over the sample tables: reruns, counts, refusals and equivalences."""

import pytest
from pyspark.sql import functions as F

from tandem.operators.policy import PolicyError, Shared, provider_users_policy, restricted_join
from tandem.operators.sharing import share_provider_users
from tandem.operators.analyses import shopping_profiles
from tandem.plans import cleanroom, identity, provisioning, simulation
from tandem.sources.tables import Tables

from .reference import duck


def test_pseudonymize_fills_once(spark, sf001, scratch):
    first = {r.table_name: tuple(r)[1:] for r in identity.pseudonymize_tables(spark, sf001, store=scratch).collect()}
    second = {r.table_name: tuple(r)[1:] for r in identity.pseudonymize_tables(spark, sf001, store=scratch).collect()}
    con = duck(sf001)
    users_nonnull = con.execute("SELECT COUNT(email) FROM shop_users").fetchone()[0]
    wallet_missing = con.execute("SELECT COUNT(*) FROM wallet_users WHERE hashed_email IS NULL").fetchone()[0]
    assert first["shop_users"][3] == users_nonnull
    assert first["wallet_users"][3] == wallet_missing
    for name in first:
        assert second[name][:3] == first[name][:3]
        assert second[name][3] == 0
    kept = spark.read.parquet(f"{scratch}/wallet_users/v=2")
    raw = Tables(spark, sf001).wallet_users
    stored = raw.where("hashed_email IS NOT NULL").select("provider_user_id", "hashed_email")
    assert stored.join(kept, ["provider_user_id", "hashed_email"], "left_anti").count() == 0


def test_snapshot_rerun_gives_same_tables(spark, sf001, scratch):
    a = sorted(map(tuple, provisioning.merchant_snapshot(spark, sf001, out=scratch).collect()))
    b = sorted(map(tuple, provisioning.merchant_snapshot(spark, sf001, out=scratch).collect()))
    assert a == b
    users = spark.read.parquet(f"{scratch}/users")
    assert users.columns == Tables(spark, sf001).shop_users.columns


def test_derived_tables_laws(spark, sf001, scratch):
    base = provisioning.base_order_totals(spark, sf001)
    n = base.count()
    users = provisioning.derive_provider_users(spark, sf001, out=scratch)
    tx = provisioning.derive_provider_transactions(spark, sf001, out=scratch)
    drawn = provisioning.exact_half_sample(spark, sf001)
    assert drawn.count() == n // 2
    assert users.count() == drawn.where("email IS NOT NULL").select("email").distinct().count()
    assert tx.count() == n // 2 - drawn.where("email IS NULL").count()
    ids = sorted(r.provider_user_id for r in users.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert tx.join(users, "provider_user_id").count() == tx.count()
    assert tx.join(base.select("order_id"), "order_id").count() == tx.count()
    assert tx.select("transaction_id").distinct().count() == tx.count()
    assert tx.where(~F.col("transaction_id").rlike(
        "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    dob = users.agg(F.min("date_of_birth"), F.max("date_of_birth")).first()
    assert str(dob[0]) >= "1950-01-01" and str(dob[1]) <= "2005-12-30"


def test_train_inference_counts(spark, sf001, scratch):
    got = {(r.snapshot, r.table_name): r.row_count
           for r in provisioning.train_inference_datasets(spark, sf001, out=scratch).collect()}
    assert len(got) == 10
    from tandem.functions.time import INFERENCE_DAY

    n = provisioning.base_order_totals(spark, sf001, INFERENCE_DAY).count()
    assert got[("inference", "transactions")] <= n // 2


def test_thresholds_refused_below_minimum(spark, sf001):
    for fn in (cleanroom.customer_segmentation, cleanroom.verified_user_counts, cleanroom.overlap_size,
               cleanroom.tier_spend_by_day, cleanroom.overlap_demographics):
        with pytest.raises(PolicyError):
            fn(spark, sf001, threshold=109)


def test_raising_the_threshold_never_adds_rows(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    counts = [cleanroom.customer_segmentation(spark, root, threshold=t).count() for t in (110, 150, 200, 10_000)]
    assert counts == sorted(counts, reverse=True) and counts[-1] == 0


def test_tvf_counts_equal_stored_hash_counts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    a = sorted(map(tuple, cleanroom.verified_user_counts(spark, root).collect()))
    b = sorted(map(tuple, cleanroom.verified_user_counts_tvf(spark, root).collect()))
    assert a == b and a


def test_threshold_cannot_be_lowered(spark, sf0001):
    with pytest.raises(PolicyError):
        cleanroom.customer_segmentation(spark, sf0001, threshold=10)


def test_payments_join_only_on_order_id(spark, sf001):
    from tandem.operators.sharing import share_transactions

    t = Tables(spark, sf001)
    shared = share_transactions(t.wallet_transactions)
    with pytest.raises(PolicyError):
        restricted_join(t.wallet_users.select("provider_user_id"), shared, "provider_user_id")
    with pytest.raises(PolicyError):
        restricted_join(t.shop_orders.select("order_id"), shared, "order_id", how="left_outer")


def test_overlap_list_refused_through_clean_room(spark, sf001):
    accounts = share_provider_users(Tables(spark, sf001).wallet_users, "test-salt")
    with pytest.raises(PolicyError):
        cleanroom.customer_overlap_list(spark, sf001, accounts=accounts)


def test_preview_and_export(spark, sf001, scratch):
    prev = cleanroom.preview_shared_view(spark, sf001, n=100)
    assert prev.count() == 100
    assert prev.join(Tables(spark, sf001).wallet_transactions, prev.columns, "left_anti").count() == 0
    assert cleanroom.preview_shared_view(spark, sf001, n=10**6).count() == Tables(spark, sf001).wallet_transactions.count()
    with pytest.raises(PolicyError):
        Shared(Tables(spark, sf001).wallet_users, provider_users_policy()).preview(5)
    with pytest.raises(PolicyError):
        cleanroom.export_result(spark, sf001, path=f"{scratch}/denied", allow_egress=False)
    import os

    assert not os.path.exists(f"{scratch}/denied")
    written = cleanroom.export_result(spark, sf001, path=f"{scratch}/ok", fmt="parquet")
    assert written.count() == cleanroom.user_enrichment(spark, sf001).count()


def test_join_back_row_law(spark, sf001):
    out = identity.hash_tvf_join_back(spark, sf001).count()
    con = duck(sf001)
    expected = con.execute("SELECT SUM(k * k) FROM (SELECT COUNT(*) AS k FROM shop_users "
                           "WHERE email IS NOT NULL GROUP BY email)").fetchone()[0]
    assert out == expected


def test_rotation_hash_equality_law(spark, sf001):
    rot = identity.rotate_email_salt(spark, sf001, salt="another-salt")
    t = Tables(spark, sf001).wallet_users.select("provider_user_id", "email")
    j = rot.join(t, "provider_user_id")
    assert j.select("hashed_email").distinct().count() == j.select("email").distinct().count()


def test_hashed_datasets_share_hashes(spark, sf001, scratch):
    got = {(r.snapshot, r.table_name): tuple(r)[2:]
           for r in provisioning.generate_hashed_datasets(spark, sf001, "s1", out=scratch).collect()}
    assert sorted(got) == [(s, t) for s in ("inference", "training") for t in ("provider_users", "users")]
    for suffix, label in (("", "training"), ("_inference", "inference")):
        users, accounts = (spark.read.parquet(f"{scratch}/{t}{suffix}") for t in ("users", "provider_users"))
        assert got[label, "users"] == (users.count(), users.where("email IS NOT NULL").count(),
                                       users.select("email").where("email IS NOT NULL").distinct().count())
        assert len(set(got[label, "provider_users"])) == 1 and got[label, "provider_users"][0] == accounts.count() > 0
        assert accounts.join(users, "hashed_email", "left_anti").count() == 0
        expected = F.base64(F.unhex(F.sha2(F.concat("email", F.lit("s1")), 256)))
        assert users.where(~F.col("hashed_email").eqNullSafe(expected)).count() == 0


def test_simulation_answers_from_stored_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    got = simulation.simulated_use_cases(spark, root, out=scratch).collect()
    count = {(r.use_case, r.segment): r.result_count for r in got}
    payments, accounts = (spark.read.parquet(f"{scratch}/{t}.parquet").count() for t in ("wallet_transactions", "wallet_users"))
    assert count["transaction_verification", None] == payments
    assert count["user_enrichment", None] >= accounts
    groups = [r for r in got if r.segment is not None]
    assert {r.use_case for r in groups} == {"customer_segmentation", "verified_user_counts"}
    assert all(r.result_count >= 110 for r in groups)
    assert all((r.average_order_value is not None) == (r.use_case == "customer_segmentation") for r in groups)
    with pytest.raises(PolicyError):
        simulation.simulated_use_cases(spark, root, threshold=109, out=scratch)


def test_shopping_profiles_by_hand(spark):
    users = spark.createDataFrame([(1, "a@x", 1), (1, "b@x", 2), (2, "b@x", 1), (3, "c@x", 1), (4, None, 1)],
                                  "id long, email string, created_at long")
    orders = spark.createDataFrame([(10, 1, "Complete", 5), (11, 2, "Shipped", 7), (12, 2, "Returned", 9),
                                    (13, 2, None, 9), (14, 1, "Complete", 9), (15, 4, "Complete", 9)],
                                   "order_id long, user_id long, status string, created_at long")
    items = spark.createDataFrame([(1, 10, 100, 1.5), (1, 10, 100, 1.5), (2, 10, 101, None), (3, 11, 100, 2.25),
                                   (4, 12, 102, 9.0), (5, 15, 103, 9.0)],
                                  "id long, order_id long, product_id long, sale_price double")
    got = {r.email: tuple(r)[1:] for r in shopping_profiles(orders, items, users).collect()}
    assert got == {"b@x": (2, 2, 3.75, 7), "c@x": (0, 0, None, None)}
