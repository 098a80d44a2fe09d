"""Salted email hashes, the join key shared by both parties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around an email before hashing on request.
EMAIL_BLANKS = " \t\r\n"


def salted_hash(email: Column | str, salt: str) -> Column:
    """Standard padded base64 of SHA-256(UTF-8 email bytes followed by the salt).

    44 characters; NULL stays NULL. No trimming, case folding or Unicode
    normalisation: the bytes as stored are hashed. `sha2` returns hex, so it
    is decoded with `unhex` before `base64`.
    """
    if not salt:
        raise ValueError("a non-empty salt is required")
    col = F.col(email) if isinstance(email, str) else email
    return F.base64(F.unhex(F.sha2(F.concat(col, F.lit(salt)), 256)))


def normalized_email(email: Column | str) -> Column:
    """Email with surrounding space, tab, CR and LF removed and lower-cased."""
    col = F.col(email) if isinstance(email, str) else email
    return F.lower(F.btrim(col, F.lit(EMAIL_BLANKS)))


def normalized_hash(email: Column | str, salt: str) -> Column:
    """Salted hash of the normalised email, so case and blanks no longer matter."""
    return salted_hash(normalized_email(email), salt)
