"""The partnership played through on generated tables, before real wallet data is shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandem.functions.secrets import resolve_salt
from tandem.functions.time import TRAINING_DAY, TimeRange, as_range
from tandem.operators.policy import DEFAULT_THRESHOLD, PolicyError
from tandem.plans.provisioning import write_dataset
from tandem.plans.use_cases import use_case_answers
from tandem.session import path_token, work_dir
from tandem.sources.tables import table_path

# The tables that the generated ones stand for.
STANDS_FOR = {"orders": "shop_orders", "order_items": "shop_order_items", "users": "shop_users",
              "provider_users": "wallet_users", "transactions": "wallet_transactions"}


def simulated_use_cases(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                        threshold: int = DEFAULT_THRESHOLD, seed: int | str = 42, out: str | None = None) -> DataFrame:
    """Answers to the four clean-room questions over generated and stored tables of a range.

    The merchant's snapshot and stand-in wallet tables are written once, with hashed
    emails, under the names of the real tables; the analyses then read only these.
    Returns use_case, segment (the tier or verification flag), result_count (orders,
    customers or accounts found) and average_order_value. Groups under the threshold are absent.
    """
    if threshold < DEFAULT_THRESHOLD:
        raise PolicyError(f"threshold {threshold} is below the minimum of {DEFAULT_THRESHOLD}")
    salt, rng = resolve_salt(spark, salt), as_range(range, TRAINING_DAY)
    stored = out or work_dir(spark, "datasets", path_token(root), "simulated", rng.label())
    write_dataset(spark, root, rng, {name: table_path(stored, real) for name, real in STANDS_FOR.items()}, seed, salt)
    return use_case_answers(spark, stored, salt, rng, threshold)
