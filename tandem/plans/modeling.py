"""Training rows, tier model training and scoring."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.hashing import salted_hash
from tandem.functions.secrets import resolve_salt
from tandem.functions.time import INFERENCE_DAY, TRAINING_DAY, TimeRange, as_range
from tandem.operators import tier_model
from tandem.operators.policy import Released, Shared, release, restricted_join
from tandem.operators.sharing import share_merchant_users, share_open
from tandem.plans.common import merchant_customers
from tandem.session import path_token, work_dir
from tandem.sources.storage import latest_version, mark_complete, path_exists
from tandem.sources.tables import Tables

FEATURES = ("age", "gender", "state", "country", "traffic_source")
FREE_TIER = "Free"


def _training_rows(spark: SparkSession, root: str, salt: str | None, range: TimeRange | None,
                   accounts: Shared | None = None) -> Released:
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    customers = merchant_customers(t, rng, salt, columns=("email", *FEATURES)).select("hashed_email", *FEATURES)
    if accounts is None:
        wallet = t.wallet_users.select(salted_hash(F.col("email"), salt).alias("hashed_email"), "account_tier")
        accounts = share_open(wallet, "wallet_users")
    joined = restricted_join(customers, accounts, "hashed_email")
    return release(joined.map(lambda df: df.select(*FEATURES, "account_tier")))


def tier_training_rows(spark: SparkSession, root: str, salt: str | None = None,
                       range: TimeRange | None = None) -> DataFrame:
    """Merchant demographics with the wallet tier for shared customers, through an open exchange."""
    return _training_rows(spark, root, salt, range).df


def model_path(spark: SparkSession, root: str, name: str = "tier_model") -> str:
    """Folder of a model; each training is saved in it as a version of its own."""
    return work_dir(spark, "models", path_token(root), name)


def saved_model(spark: SparkSession, root: str, name: str = "tier_model") -> str | None:
    """The newest completely saved version of a model; without versions, one saved in the folder itself."""
    path = model_path(spark, root, name)
    latest = latest_version(spark, path)
    if latest:
        return latest[1]
    return path if path_exists(spark, f"{path}/metadata") else None


def train_tier_model(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                     name: str = "tier_model", accounts: Shared | None = None) -> DataFrame:
    """Train and save the tier classifier; refused unless every input allows egress.

    Earlier versions stay, so jobs may train, save and read a model at the same time.
    Returns one row per label with its number of training rows.
    """
    rows = _training_rows(spark, root, salt, range, accounts)
    rows.require_egress("training")
    training = rows.df.where(F.col("account_tier").isNotNull())
    model = tier_model.train(training)
    version = f"{model_path(spark, root, name)}/v={time.time_ns()}"
    tier_model.save(model, version)
    mark_complete(spark, version)
    return training.groupBy("account_tier").agg(F.count(F.lit(1)).alias("training_rows"))


def _scored(spark: SparkSession, root: str, salt: str | None, range: TimeRange | None, name: str) -> DataFrame:
    """Scored pairs of account and inference-day customer, with the account's `current_tier`."""
    if saved_model(spark, root, name) is None:
        train_tier_model(spark, root, salt, name=name)
    model = tier_model.load(saved_model(spark, root, name))
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, INFERENCE_DAY)
    merchant_view = share_merchant_users(merchant_customers(t, rng, None, columns=("email", *FEATURES)), salt)
    own = t.wallet_users.select("provider_user_id", "email", F.col("account_tier").alias("current_tier"),
                                salted_hash(F.col("email"), salt).alias("hashed_email"))
    rows = release(restricted_join(own, merchant_view, "hashed_email")).df
    keep = ["provider_user_id", "email", "current_tier"]
    return tier_model.score(model, rows.select(*keep, *FEATURES), keep)


def predict_tier(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                 name: str = "tier_model") -> DataFrame:
    """Score the inference-day shared customers with the saved model (trained first if absent).

    The wallet provider joins its accounts to the merchant's customer view on
    the hash; scoring is allowed without egress.
    """
    return _scored(spark, root, salt, range, name).drop("current_tier")


def evaluate_tier_model(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                        name: str = "tier_model") -> DataFrame:
    """How often the saved model is right on the inference day's customers, tier by tier.

    Per tier that occurs: scored_rows (accounts of the tier), predicted_rows (accounts
    predicted to be) and correct_rows (both). Accounts without a tier are left out.
    """
    actual, predicted = F.col("current_tier"), F.col("predicted_account_tier")
    pairs = _scored(spark, root, salt, range, name).where(actual.isNotNull()).groupBy(actual, predicted).count()
    n, none = F.col("count"), F.lit(0).cast("long")

    def part(tier, scored, predicted_rows, correct):
        return F.struct(tier.alias("account_tier"), scored.alias("scored"), predicted_rows.alias("predicted"),
                        correct.alias("correct"))

    parts = F.array(part(actual, n, none, F.when(actual == predicted, n).otherwise(none)), part(predicted, none, n, none))
    return pairs.select(F.inline(parts)).groupBy("account_tier").agg(
        F.sum("scored").alias("scored_rows"), F.sum("predicted").alias("predicted_rows"),
        F.sum("correct").alias("correct_rows")).where("scored_rows > 0")


def upgrade_candidates(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                       name: str = "tier_model") -> DataFrame:
    """Free accounts by how likely their owner belongs in a paid tier, most likely first.

    The saved model scores each account's matches among the inference day's
    customers; the highest probability of a paid tier counts.
    """
    paid = F.filter("predicted_account_tier_probs", lambda p: p["label"] != FREE_TIER)
    probability = F.least(F.aggregate(paid, F.lit(0.0), lambda total, p: total + p["prob"]), F.lit(1.0))
    free = _scored(spark, root, salt, range, name).where(F.col("current_tier") == FREE_TIER)
    return free.groupBy("provider_user_id").agg(F.max(probability).alias("upgrade_probability")).orderBy(
        F.desc("upgrade_probability"))
