"""Governance jobs: row and column security, masking, scans, redaction, encryption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.crypto import decrypt_token, encrypt_token, protect_keys
from tandem.functions.digit_tokens import number_token, token_number
from tandem.functions.hashing import salted_hash
from tandem.functions.secrets import ENC_KEY_VARIABLE, MAC_KEY_VARIABLE, resolve_key, resolve_salt
from tandem.operators.disclosure import anonymous_groups, latest_with_ties, risky_sets
from tandem.operators.protect import (
    column_security as _column_security,
    mask_by_role,
    redact,
    row_security as _row_security,
    scan_columns,
    sensitive_columns,
)
from tandem.operators.snapshot import latest_per_key
from tandem.session import path_token, work_dir
from tandem.sources.storage import replace_table
from tandem.sources.tables import Tables

DEFAULT_GRANTED_TAGS = ("identifier", "demographic", "location", "marketing")
SCANNED_TABLES = ("shop_users", "wallet_users", "wallet_feed")


def row_security(spark: SparkSession, root: str, reader: str = "emea_marketing") -> DataFrame:
    """Customer records of the countries granted to the reader."""
    t = Tables(spark, root)
    return _row_security(t.shop_users, t.reader_grants, reader)


def column_security(spark: SparkSession, root: str, table: str = "shop_users",
                    granted: Sequence[str] = DEFAULT_GRANTED_TAGS) -> DataFrame:
    """The table without the columns whose tags the role has not been granted."""
    t = Tables(spark, root)
    return _column_security(t.get(table), t.column_tags, table, granted)


def pii_scan_tables(spark: SparkSession, root: str, tables: Sequence[str] = SCANNED_TABLES) -> DataFrame:
    """Rows holding each kind of sensitive value, per table and string column."""
    t = Tables(spark, root)
    scans = [scan_columns(t.get(name), name) for name in tables]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out.where(F.col("matches") > 0).drop("non_null")


def pii_scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding an email, IPv4 address or card number, per kind."""
    docs = Tables(spark, root).documents.select("text")
    scan = scan_columns(docs, "documents", columns=["text"])
    return scan.where(F.col("matches") > 0).drop("non_null")


def redact_text_pii(spark: SparkSession, root: str) -> DataFrame:
    """Each document with emails and IPv4 addresses replaced by placeholders."""
    docs = Tables(spark, root).documents.select("doc_id", "text")
    text, count = redact("text")
    return docs.select("doc_id", text.alias("redacted_text"), count.alias("redactions"))


def found_tags_path(spark: SparkSession, root: str, table: str) -> str:
    """Where `scan_and_restrict_columns` records the tags it found in a table's columns."""
    return work_dir(spark, "column_tags", path_token(root), table)


def scan_and_restrict_columns(spark: SparkSession, root: str, table: str = "shop_users",
                              min_share: float = 0.01, tags_out: str | None = None) -> DataFrame:
    """Scan a table's string columns, then publish it without the sensitive ones.

    The tags found are written to `tags_out` (by default `found_tags_path`) as
    (table_name, column_name, tag), replacing those of an earlier scan. They are
    few, a row for each column and tag, and decide the projection.
    """
    df = Tables(spark, root).get(table)
    path = tags_out or found_tags_path(spark, root, table)
    found = sensitive_columns(scan_columns(df, table), min_share)
    replace_table(found.select(F.lit(table).alias("table_name"), "column_name", F.explode("tags").alias("tag")), path)
    hidden = {r["column_name"] for r in spark.read.parquet(path).select("column_name").distinct().collect()}
    return df.select(*[c for c in df.columns if c not in hidden])


def mask_columns_by_role(spark: SparkSession, root: str, role: str = "analyst",
                         salt: str | None = None) -> DataFrame:
    """Customer records masked for the reader's role, from the same stored table."""
    return mask_by_role(Tables(spark, root).shop_users, role, resolve_salt(spark, salt))


def _keys(spark: SparkSession, enc_key: bytes | None, mac_key: bytes | None) -> tuple[bytes, bytes]:
    enc_key, mac_key = resolve_key(enc_key, ENC_KEY_VARIABLE), resolve_key(mac_key, MAC_KEY_VARIABLE)
    protect_keys(spark, enc_key, mac_key)
    return enc_key, mac_key


def deterministic_encrypt(spark: SparkSession, root: str, enc_key: bytes | None = None,
                          mac_key: bytes | None = None) -> DataFrame:
    """Each wallet account's email replaced by its deterministic token."""
    enc_key, mac_key = _keys(spark, enc_key, mac_key)
    users = Tables(spark, root).wallet_users
    return users.select("provider_user_id", encrypt_token(F.col("email"), enc_key, mac_key).alias("email_token"))


def decrypt_tokens(spark: SparkSession, root: str, enc_key: bytes | None = None,
                   mac_key: bytes | None = None, tokens: DataFrame | None = None) -> DataFrame:
    """Emails recovered from tokens; a token that fails authentication fails the job."""
    enc_key, mac_key = _keys(spark, enc_key, mac_key)
    if tokens is None:
        tokens = deterministic_encrypt(spark, root, enc_key, mac_key)
    return tokens.select("provider_user_id", decrypt_token(F.col("email_token"), enc_key).alias("email"))


def encrypted_key_join(spark: SparkSession, root: str, enc_key: bytes | None = None,
                       mac_key: bytes | None = None) -> DataFrame:
    """Customer pairs of both parties matched on deterministic email tokens."""
    enc_key, mac_key = _keys(spark, enc_key, mac_key)
    t = Tables(spark, root)
    merchant = latest_per_key(t.shop_users.select("id", "created_at", "email")).select(
        F.col("id").alias("user_id"), encrypt_token(F.col("email"), enc_key, mac_key).alias("email_token")
    )
    wallet = t.wallet_users.select(
        "provider_user_id", encrypt_token(F.col("email"), enc_key, mac_key).alias("email_token")
    )
    return merchant.join(wallet, "email_token", "inner").select("user_id", "provider_user_id").distinct()


def tokenized_accounts(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Wallet accounts under tokens that look like account numbers, with their payments counted by token.

    `restored_id` is the number that the key holder gets back from the token.
    """
    key = resolve_key(key, MAC_KEY_VARIABLE)
    protect_keys(spark, key, key)
    t = Tables(spark, root)
    token = number_token(F.col("provider_user_id"), key).alias("account_token")
    payments = t.wallet_transactions.select("provider_user_id", "transaction_id").distinct().groupBy("provider_user_id").agg(
        F.count("transaction_id").alias("payment_count")).select(token, "payment_count")
    accounts = t.wallet_users.select("provider_user_id", token)
    return accounts.join(payments, "account_token", "left").select(
        "provider_user_id", "account_token", token_number(F.col("account_token"), key).alias("restored_id"),
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"))


def risky_column_sets(spark: SparkSession, root: str, columns: Sequence[str] | None = None, max_share: float = 0.01) -> DataFrame:
    """The smallest sets of customer columns that together single out more than `max_share` of all customers."""
    users = Tables(spark, root).shop_users
    columns = columns or [c for c in users.columns if c not in ("id", "email")]
    found, people = risky_sets(latest_with_ties(users.select(*{"id", "created_at", *columns})), "id", columns, max_share)
    rows = [(",".join(names), n, people) for names, n in found]
    return spark.createDataFrame(rows, "column_set string, singled_out long, customers long")


def k_anonymous_customers(spark: SparkSession, root: str, salt: str | None = None, k: int = 110) -> DataFrame:
    """Hashed emails of all customers with age and country coarse enough that each combination fits at least k people."""
    salt = resolve_salt(spark, salt)
    latest = latest_per_key(Tables(spark, root).shop_users.select("id", "created_at", "email", "age", "country")).where("email is not null")
    people = latest.select(salted_hash(F.col("email"), salt).alias("hashed_email"), "age", "country")
    return anonymous_groups(people, "hashed_email", k).select("hashed_email", "age_from", "age_to", "countries")
