"""Keeping secrets (salts, keys) out of query plans and logs.

Spark prints literals in `explain()` and in the SQL tab of its logs. Spark's
`spark.sql.redaction.string.regex` replaces matching text in those outputs,
so every secret a job uses is added to that pattern before the plan is built.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

from tandem.session import SALT_KEY, _conf

REDACTION_KEY = "spark.sql.redaction.string.regex"

# Where secrets come from when a job gets none as an argument. The name of the
# session setting contains "secret", so Spark redacts it from its environment listing.
SALT_VARIABLE = "TANDEM_SALT"
ENC_KEY_VARIABLE = "TANDEM_ENC_KEY"
MAC_KEY_VARIABLE = "TANDEM_MAC_KEY"


def protect(spark: SparkSession, *secrets: str | bytes) -> None:
    """Redact each secret, in text and in hexadecimal literal form, from plans."""
    parts = []
    for secret in secrets:
        if not secret:
            continue
        if isinstance(secret, bytes):
            parts.append(secret.hex().upper())
            parts.append(secret.hex())
            try:
                parts.append(re.escape(secret.decode("utf-8")))
            except UnicodeDecodeError:
                pass
        else:
            parts.append(re.escape(secret))
            parts.append(secret.encode("utf-8").hex().upper())
    if not parts:
        return
    current = spark.conf.get(REDACTION_KEY, None)
    pieces = [current] if current else []
    pieces.extend(p for p in dict.fromkeys(parts) if p and f"|{p}|" not in f"|{current or ''}|")
    spark.conf.set(REDACTION_KEY, "|".join(pieces))


def resolve_salt(spark: SparkSession, salt: str | None) -> str:
    """The salt to hash with: the argument, the session setting or the environment; there is no default."""
    value = salt or _conf(spark, SALT_KEY) or os.environ.get(SALT_VARIABLE)
    if not value:
        raise ValueError(f"a salt is required: pass salt=, or set {SALT_KEY} or {SALT_VARIABLE}")
    protect(spark, value)
    return value


def resolve_key(key: bytes | None, variable: str) -> bytes:
    """A key: the argument, or 64 hexadecimal digits in the environment; there is no default."""
    if key is not None:
        return key
    if not os.environ.get(variable):
        raise ValueError(f"a key is required: pass it, or set {variable} to 64 hexadecimal digits")
    return bytes.fromhex(os.environ[variable])
