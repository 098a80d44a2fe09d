"""Writes and loads: JSON lines under a schema, typed tables with required fields, open-exchange views."""

import pytest
from pyspark.sql import types as T

from tandem.sources.storage import load_json_lines, replace_table, write_json_lines, write_typed_table
from tandem.sources.tables import register_views

SCHEMA = T.StructType([
    T.StructField("provider_user_id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
])


def test_json_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a@example.com", None), (2, "b@example.com", "Paris")], SCHEMA)
    write_json_lines(df, f"{scratch}/j")
    back = load_json_lines(spark, f"{scratch}/j", SCHEMA, "provider_users")
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_lines_refuse_null_required_and_malformed(spark, scratch):
    with open(f"{scratch}/null.json", "w") as fh:
        fh.write('{"provider_user_id": 1, "email": null}\n')
    with pytest.raises(Exception, match="required"):
        load_json_lines(spark, f"{scratch}/null.json", SCHEMA, "provider_users").collect()
    with open(f"{scratch}/bad.json", "w") as fh:
        fh.write('{"provider_user_id": 1, "email": "x@example.com"\n')
    with pytest.raises(Exception):
        load_json_lines(spark, f"{scratch}/bad.json", SCHEMA).collect()


def test_typed_table_checks_required_fields_and_replaces(spark, scratch):
    good = spark.createDataFrame([(1, "a@example.com", "Oslo")], "provider_user_id long, email string, city string")
    write_typed_table(good, f"{scratch}/t", SCHEMA, "provider_users")
    bad = spark.createDataFrame([(2, None, "Rome")], "provider_user_id long, email string, city string")
    with pytest.raises(Exception, match="provider_users.email is required"):
        write_typed_table(bad, f"{scratch}/t", SCHEMA, "provider_users")
    import os

    assert not os.path.exists(f"{scratch}/t/_SUCCESS")
    write_typed_table(good, f"{scratch}/t", SCHEMA, "provider_users")
    assert [r.provider_user_id for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]
    replace_table(good.withColumn("provider_user_id", good.provider_user_id + 1), f"{scratch}/t")
    assert [r.provider_user_id for r in spark.read.parquet(f"{scratch}/t").collect()] == [2]


def test_open_exchange_views(spark, sf001):
    names = register_views(spark, sf001, ("wallet_users", "wallet_transactions"))
    assert names == ["wallet_users", "wallet_transactions"]
    n = spark.sql("SELECT COUNT(*) AS n FROM wallet_transactions t JOIN wallet_users u "
                  "ON t.provider_user_id = u.provider_user_id").first().n
    assert n > 0
