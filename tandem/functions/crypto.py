"""Deterministic, authenticated email tokens that still join.

token = hex(iv || ciphertext || tag) where iv is the first 12 bytes of
HMAC-SHA-256(mac_key, email) and the ciphertext and 16-byte tag come from
AES-256-GCM under enc_key with that iv (the synthetic-IV construction of
Rogaway and Shrimpton, 2006). Equal emails give equal tokens; tampered
tokens fail authentication on decryption. Spark has no `hmac`, so the HMAC
is two nested `sha2` calls over the key padded with the standard inner and
outer pads; everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tandem.functions.secrets import protect

BLOCK = 64  # SHA-256 block size in bytes
IV_BYTES = 12
TAG_BYTES = 16


def _check_key(key: bytes, name: str) -> bytes:
    if not isinstance(key, (bytes, bytearray)) or len(key) != 32:
        raise ValueError(f"{name} must be 32 bytes")
    return bytes(key)


def _pads(mac_key: bytes) -> tuple[bytes, bytes]:
    key = mac_key.ljust(BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256(message: Column, mac_key: bytes) -> Column:
    """HMAC-SHA-256 of a binary column under mac_key, as binary."""
    inner_pad, outer_pad = _pads(_check_key(mac_key, "mac_key"))
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def protect_keys(spark: SparkSession, enc_key: bytes, mac_key: bytes) -> None:
    """Redact both keys and the padded MAC keys from plans and logs."""
    inner_pad, outer_pad = _pads(_check_key(mac_key, "mac_key"))
    protect(spark, _check_key(enc_key, "enc_key"), mac_key, inner_pad, outer_pad)


def encrypt_token(text: Column, enc_key: bytes, mac_key: bytes) -> Column:
    """Deterministic AES-256-GCM token of a string column, lower-case hex; NULL stays NULL."""
    data = F.encode(text, "UTF-8")
    iv = F.substr(hmac_sha256(data, mac_key), F.lit(1), F.lit(IV_BYTES))
    sealed = F.aes_encrypt(data, F.lit(_check_key(enc_key, "enc_key")), F.lit("GCM"), F.lit("DEFAULT"), iv,
                           F.lit(b""))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.lower(F.hex(sealed)))


def decrypt_token(token: Column, enc_key: bytes) -> Column:
    """Email of a token; a token that fails authentication makes the job fail."""
    sealed = F.coalesce(F.unhex(token), F.raise_error(F.lit("altered token: not hexadecimal")).cast("binary"))
    plain = F.aes_decrypt(sealed, F.lit(_check_key(enc_key, "enc_key")), F.lit("GCM"))
    return F.when(token.isNull(), F.lit(None).cast("string")).otherwise(F.decode(plain, "UTF-8"))
