"""Publishing both parties' tables without sensitive columns, and checking what was published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.hashing import salted_hash
from tandem.functions.secrets import resolve_salt
from tandem.operators.policy import Policy, Shared, merchant_users_policy, provider_users_policy, transactions_policy
from tandem.operators.protect import count_sensitive, scan_columns, sensitive_columns
from tandem.session import path_token, work_dir
from tandem.sources.storage import replace_table
from tandem.sources.tables import Tables, read_table, table_path

# The rules under which each published table may be used.
LISTINGS = {
    "shop_users": merchant_users_policy(),
    "shop_orders": Policy("orders", join_columns=("order_id",)),
    "shop_order_items": Policy("order_items", join_columns=("order_id",)),
    "wallet_users": provider_users_policy(),
    "wallet_transactions": transactions_policy(),
}


def publication_path(spark: SparkSession, root: str) -> str:
    """Folder of the tables that `protected_publication` publishes."""
    return work_dir(spark, "published", path_token(root))


def published_table(spark: SparkSession, folder: str, table: str) -> Shared:
    """A published table under its rules: people join on hashed_email only, orders and payments on order_id only."""
    return Shared(read_table(spark, folder, table), LISTINGS[table])


def column_action(column: str, tags: list[str], info_types: list[str]) -> str:
    """What happens to a column: hashed, withheld or published."""
    if column == "email":
        return "hashed"
    return "withheld" if info_types or any(tag.startswith("pii.") for tag in tags) else "published"


def protected(df: DataFrame, actions: dict[str, str], salt: str) -> DataFrame:
    """The published columns of a table, with hashed_email, made anew, in place of email."""
    columns = []
    for name in df.columns:
        if actions[name] == "hashed":
            columns.append(salted_hash(F.col(name), salt).alias("hashed_email"))
        elif actions[name] == "published" and not (name == "hashed_email" and "email" in df.columns):
            columns.append(F.col(name))
    return df.select(*columns)


def protected_publication(spark: SparkSession, root: str, salt: str | None = None, min_share: float = 0.01,
                          out: str | None = None) -> DataFrame:
    """Find and classify the sensitive columns of both parties' tables, publish the tables without them and scan again.

    A column is sensitive if it is tagged `pii.` or a detector matches at least `min_share` of its values.
    Returns one row per column: its tags, the kinds of values found, the action taken and the published
    rows in which some detector still finds a match (`remaining`). Only this catalogue, a few rows for each
    column, passes through the driver. Tables are written with all their rows, replacing earlier ones.
    """
    salt = resolve_salt(spark, salt)
    out = out or publication_path(spark, root)
    tables = {name: Tables(spark, root).get(name) for name in LISTINGS}
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    found = union([sensitive_columns(scan_columns(df, name), min_share).withColumn("table_name", F.lit(name))
                   for name, df in tables.items()])
    info_types = {(r.table_name, r.column_name): r.tags for r in found.collect()}
    tagged = Tables(spark, root).column_tags.where("tag is not null").groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"))
    tags = {(r.table_name, r.column_name): r.tags for r in tagged.collect()}

    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    action = {key: column_action(key[1], tags.get(key, []), info_types.get(key, [])) for key in columns}
    for name, df in tables.items():
        replace_table(protected(df, {c: action[name, c] for c in df.columns}, salt), table_path(out, name))

    again = union([count_sensitive(published_table(spark, out, name).owner_view(), name) for name in tables])
    remaining = {(r.table_name, r.column_name): r.remaining for r in again.collect()}
    listed = lambda values: ",".join(values) or None
    rows = [(*key, listed(tags.get(key, [])), listed(info_types.get(key, [])), action[key],
             remaining.get(key, 0) if action[key] == "published" else 0) for key in columns]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, tags string, info_types string, action string, remaining long")
