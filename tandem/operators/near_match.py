"""Match emails that differ by a typing error, from keyed codes alone.

Two texts are one edit apart only if taking a character out of one or both makes them equal.
So each party sends keyed codes of its emails and of all their versions with one character
taken out; nobody can read an email from these or make them without the key. A common code
proves that two emails are at most two edits apart, and no pair that is one apart is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.functions.crypto import hmac_sha256
from tandem.functions.hashing import normalized_email
from tandem.operators.policy import Restricted, Shared, restricted_join


def email_codes(people: DataFrame, email: str, key: bytes) -> DataFrame:
    """Codes of each distinct email: (whole, code, cut), cut telling that a character was taken out.

    Surrounding blanks and letter case don't count; NULL gives no codes. `whole` is the code of the email itself.
    """
    code = lambda text: F.substr(hmac_sha256(F.encode(text, "UTF-8"), key), F.lit(1), F.lit(16))
    emails = people.select(normalized_email(email).alias("e")).where("e is not null").distinct().withColumn("whole", code(F.col("e")))
    places = F.when(F.length("e") > 0, F.sequence(F.lit(1), F.length("e"))).otherwise(F.array().cast("array<int>"))
    cut = F.array_distinct(F.transform(places, lambda i: F.concat(F.left("e", i - 1), F.substr("e", i + 1))))
    texts = F.concat(F.array(F.struct(F.lit(False).alias("cut"), F.col("e").alias("text"))),
                     F.transform(cut, lambda t: F.struct(F.lit(True).alias("cut"), t.alias("text"))))
    return emails.select("whole", F.inline(texts)).select("whole", code(F.col("text")).alias("code"), "cut")


def whole_code(people: DataFrame, email: str, key: bytes) -> DataFrame:
    """Add `whole`, the code of each row's own email."""
    return people.withColumn("whole", F.substr(hmac_sha256(F.encode(normalized_email(email), "UTF-8"), key), F.lit(1), F.lit(16)))


def near_codes(own: DataFrame, partner: DataFrame | Shared) -> Restricted:
    """Pairs of emails with a common code: (whole, partner_whole, edits), edits being the most that lie between them.

    The partner's table has the columns partner_whole, code and partner_cut.
    """
    equal = F.col("whole") == F.col("partner_whole")
    met = restricted_join(own, partner, "code")
    return met.map(lambda df: df.where(~equal | ~(F.col("cut") | F.col("partner_cut"))).groupBy("whole", "partner_whole").agg(
        F.min(F.col("cut").cast("int") + F.col("partner_cut").cast("int")).alias("edits")))
