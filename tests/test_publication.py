"""Published tables hold no sensitive column, and their rules and leftovers are as stated."""

import pytest

from tandem.functions.hashing import salted_hash
from tandem.operators.policy import PolicyError, restricted_join
from tandem.plans.publication import LISTINGS, protected_publication, published_table
from tandem.sources.tables import Tables


def test_publication_keeps_rows_and_drops_sensitive_columns(spark, odd_dir, scratch):
    report = {(r.table_name, r.column_name): r for r in protected_publication(spark, odd_dir, out=scratch).collect()}
    t = Tables(spark, odd_dir)
    assert set(report) == {(name, c) for name in LISTINGS for c in t.get(name).columns}
    sensitive = {(r.table_name, r.column_name) for r in t.column_tags.collect() if r.tag.startswith("pii.")}
    for name in LISTINGS:
        raw, public = t.get(name), published_table(spark, scratch, name).owner_view()
        assert "email" not in public.columns and not sensitive & {(name, c) for c in public.columns}
        kept = [c for c in raw.columns if report[name, c].action == "published" and c != "hashed_email"]
        hashed = [salted_hash(raw["email"], "test-salt").alias("hashed_email")] if "email" in raw.columns else []
        want = raw.select(*kept, *hashed)
        assert sorted(public.columns) == sorted(want.columns)
        public = public.select(*want.columns)
        assert public.exceptAll(want).isEmpty() and want.exceptAll(public).isEmpty()


def test_rare_findings_stay_and_are_counted(spark, scratch):
    """Made-up values: notes hold an email in 1 of 100 rows, remarks in 1 of 101 that are not NULL."""
    write = lambda name, df: df.write.parquet(f"{scratch}/in/{name}.parquet")
    rows = [(i, "ann@example.org" if i == 0 else "none" if i < 100 else None, "bob@example.org 10.0.0.1" if i == 0 else "none")
            for i in range(101)]
    for name in LISTINGS:
        write(name, spark.createDataFrame(rows, "id long, notes string, remarks string"))
    write("column_tags", spark.createDataFrame([("shop_users", "id", "z"), ("shop_users", "id", "a"), ("shop_users", "id", "a")],
                                               "table_name string, column_name string, tag string"))
    got = {r.column_name: tuple(r)[2:] for r in protected_publication(spark, f"{scratch}/in", out=f"{scratch}/out").collect()
           if r.table_name == "shop_users"}
    assert got == {"id": ("a,z", None, "published", 0), "notes": (None, "EMAIL_ADDRESS", "withheld", 0),
                   "remarks": (None, None, "published", 1)}


def test_published_tables_join_only_as_allowed(spark, sf0001, scratch):
    protected_publication(spark, sf0001, out=scratch)
    accounts, customers, payments = (published_table(spark, scratch, n) for n in ("wallet_users", "shop_users", "wallet_transactions"))
    assert not restricted_join(customers, accounts, "hashed_email").df.isEmpty()
    assert not restricted_join(Tables(spark, sf0001).shop_orders.select("order_id"), payments, "order_id").df.isEmpty()
    for view, key in ((accounts, "city"), (customers, "city"), (payments, "provider_user_id")):
        with pytest.raises(PolicyError):
            restricted_join(view.owner_view(), view, key)
