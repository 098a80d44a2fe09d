"""Trust and fraud analysis over the identities of both parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.operators.linking import linked_groups, links_by_value
from tandem.operators.policy import Shared
from tandem.operators.sharing import share_open
from tandem.session import path_token, work_dir
from tandem.sources.storage import replace_table
from tandem.sources.tables import Tables


def _member(party: str, number: str) -> Column:
    return F.struct(F.lit(party).alias("party"), F.col(number).alias("member_id"))


def linked_identities(spark: SparkSession, root: str, accounts: Shared | None = None, out: str | None = None) -> DataFrame:
    """Merchant customers and wallet accounts that belong together, one row per customer and account.

    Members are linked if they have an email in common, in any of their records, or if the account
    paid for one of the customer's orders. A group holds all that are linked through any number of
    others. Each row tells how many customers and accounts its group has and the smallest id of each.
    Needs an open exchange: accounts that come through a clean-room view are refused. The result is
    stored in `out`, replacing an earlier one.
    """
    t = Tables(spark, root)
    accounts = (accounts or share_open(t.wallet_users, "wallet_users")).rows().select("provider_user_id", "email")
    payments = share_open(t.wallet_transactions, "wallet_transactions").rows().select("order_id", "provider_user_id")
    customers = t.shop_users.select("id", "email")

    holders = customers.select(_member("merchant", "id").alias("member"), "email").union(
        accounts.select(_member("wallet", "provider_user_id"), "email"))
    paid = t.shop_orders.select("order_id", F.col("user_id").alias("id")).join(payments, "order_id").select(
        "id", "provider_user_id").distinct()
    paid = paid.join(customers, "id", "left_semi").join(accounts, "provider_user_id", "left_semi")
    links = links_by_value(holders, "member", "email").union(
        paid.select(_member("merchant", "id"), _member("wallet", "provider_user_id")))

    path = out or work_dir(spark, "linked_identities", path_token(root))
    with linked_groups(links) as groups:
        members = holders.select("member").distinct()
        placed = members.join(groups, members["member"] == groups["a"], "left").select(
            "member.*", F.coalesce("b", "member").alias("group"))
        own = lambda party: F.when(F.col("party") == party, F.col("member_id"))
        totals = placed.groupBy("group").agg(
            F.count(own("merchant")).alias("customers"), F.count(own("wallet")).alias("accounts"),
            F.min(own("merchant")).alias("lowest_customer_id"), F.min(own("wallet")).alias("lowest_account_id"))
        replace_table(placed.join(totals, "group").drop("group"), path)
    return spark.read.parquet(path)
