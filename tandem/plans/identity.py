"""Pseudonymisation jobs: fill, rotate and audit salted hashes; the partner hash function."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tandem.functions.crypto import protect_keys
from tandem.functions.hashing import normalized_hash, salted_hash
from tandem.functions.secrets import MAC_KEY_VARIABLE, resolve_key, resolve_salt
from tandem.operators.identity import fill_hashes, hash_audit, join_back, offer_function
from tandem.operators.near_match import email_codes, near_codes, whole_code
from tandem.operators.policy import Shared, release
from tandem.operators.sharing import share_open
from tandem.operators.snapshot import latest_per_key
from tandem.session import path_token, work_dir
from tandem.sources.storage import latest_version
from tandem.sources.tables import Tables

PSEUDONYMIZED_TABLES = ("shop_users", "wallet_users")


def _store(spark: SparkSession, root: str, store: str | None) -> str:
    return store or work_dir(spark, "pseudonymized", path_token(root))


def pseudonymize_tables(spark: SparkSession, root: str, salt: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Fill missing salted hashes in both customer tables and audit each table.

    Each run reads the newest stored version of a table (the raw table on
    the first run), fills only NULL hashes and writes the result as the next
    version `v=<n>`; earlier versions stay. A rerun therefore fills nothing
    and reports rows_filled 0. Returns one audit row per table.
    """
    salt = resolve_salt(spark, salt)
    t = Tables(spark, root)
    base = _store(spark, root, store)
    audits = []
    for name in PSEUDONYMIZED_TABLES:
        table_root = f"{base}/{name}"
        current = latest_version(spark, table_root)
        source = spark.read.parquet(current[1]) if current else t.get(name)
        version = (current[0] + 1) if current else 1
        filled = fill_hashes(source, salt)
        target = f"{table_root}/v={version}"
        # Count the filled rows while writing instead of in a second pass.
        observed = Observation(f"fill_{name}_{version}")
        (filled.observe(observed, F.count_if("_filled").alias("rows_filled"))
         .drop("_filled").write.mode("overwrite").parquet(target))
        rows_filled = observed.get["rows_filled"]
        audit = spark.read.parquet(target).agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count("hashed_email").alias("hashed_rows"),
            F.count_distinct("hashed_email").alias("unique_hashes"),
        )
        audit = audit.withColumn("rows_filled", F.lit(rows_filled).cast("bigint"))
        audits.append(audit.select(F.lit(name).alias("table_name"), "total_rows", "hashed_rows",
                                   "unique_hashes", "rows_filled"))
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def rotate_email_salt(spark: SparkSession, root: str, salt: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Re-hash every wallet account's email under a new salt, replacing stored hashes.

    Writes wallet_users with every hashed_email replaced as a new version and
    returns (provider_user_id, hashed_email).
    """
    salt = resolve_salt(spark, salt)
    t = Tables(spark, root)
    table_root = f"{_store(spark, root, store)}/rotated/wallet_users"
    users = t.wallet_users
    rotated = users.withColumn("hashed_email", salted_hash(F.col("email"), salt))
    current = latest_version(spark, table_root)
    target = f"{table_root}/v={(current[0] + 1) if current else 1}"
    rotated.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("provider_user_id", "hashed_email")


def hash_tvf(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """The partner hash function applied to the merchant's customer table."""
    fn = offer_function("hash_tvf", resolve_salt(spark, salt))
    return fn(Tables(spark, root).shop_users)


def hash_tvf_join_back(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """Every customer row with the hash attached by byte-equal email (k rows give k*k)."""
    fn = offer_function("hash_tvf", resolve_salt(spark, salt))
    return join_back(Tables(spark, root).shop_users, fn)


def normalized_email_hash(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """Hash of the trimmed, lower-cased email, so case and blanks no longer block matches."""
    salt = resolve_salt(spark, salt)
    users = Tables(spark, root).shop_users
    return users.select("id", "email", normalized_hash(F.col("email"), salt).alias("hashed_email"))


def deidentified_view(spark: SparkSession, root: str, salt: str | None = None,
                      keep: tuple[str, ...] = ("age", "country")) -> DataFrame:
    """Hashed email and the chosen columns only, one row per customer record."""
    from tandem.operators.protect import deidentify

    return deidentify(Tables(spark, root).shop_users, resolve_salt(spark, salt), keep)


def hash_coverage_audit(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """Stored hashes of wallet_users: coverage, distinct values, stale and missing hashes."""
    return hash_audit(Tables(spark, root).wallet_users, resolve_salt(spark, salt))


__all__ = [
    "pseudonymize_tables",
    "rotate_email_salt",
    "hash_tvf",
    "hash_tvf_join_back",
    "normalized_email_hash",
    "deidentified_view",
    "hash_coverage_audit",
]


def near_email_matches(spark: SparkSession, root: str, key: bytes | None = None, accounts: Shared | None = None) -> DataFrame:
    """Customers and wallet accounts whose emails are at most one typing error apart, found through keyed codes.

    Some pairs two errors apart are found too. The similarity is 1 / (1 + e), with e the most edits that
    lie between the emails. The wallet's codes come through an open exchange; a thresholded view is refused.
    """
    key = resolve_key(key, MAC_KEY_VARIABLE)
    protect_keys(spark, key, key)
    t = Tables(spark, root)
    customers = whole_code(latest_per_key(t.shop_users.select("id", "created_at", "email")), "email", key).select("id", "whole")
    wallet = whole_code(t.wallet_users, "email", key).select("provider_user_id", F.col("whole").alias("partner_whole"))
    if accounts is None:
        codes = email_codes(t.wallet_users, "email", key).toDF("partner_whole", "code", "partner_cut")
        accounts = share_open(codes, "wallet_email_codes")
    near = release(near_codes(email_codes(t.shop_users, "email", key), accounts)).df
    return customers.join(near, "whole").join(wallet, "partner_whole").select(
        "id", "provider_user_id", (1 / (1 + F.col("edits"))).alias("similarity"))
