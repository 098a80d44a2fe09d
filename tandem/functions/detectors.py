"""Sensitive-data detectors as Java regular expressions evaluated inside Spark.

Each detector is a pattern plus an optional validator column function.
Matching runs in the JVM (`rlike`, `regexp_extract_all`, `regexp_replace`),
so scans stay in whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email: letters, digits or . _ % + - ; @ ; two or more dot-joined labels of
# letters, digits or hyphens, the last label at least two letters. A match only
# starts where such a run of characters starts (or the last match ended), and the
# labels are read character by character, so time grows with the text's length alone.
_LOCAL = r"[\p{L}\p{Nd}._%+-]"
EMAIL_PATTERN = rf"(?i)(?:\G|(?<!{_LOCAL})){_LOCAL}++@(?!\.)(?:[\p{{L}}\p{{Nd}}.-](?<!\.\.))*(?<!\.)\.\p{{L}}{{2,}}"
# IPv4: four numbers 0-255 joined by dots, not touching another digit or dot.
IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"(?<![0-9.])(?:{IPV4_OCTET}\.){{3}}{IPV4_OCTET}(?![0-9.])"
# Card number: 13 to 19 digits, optionally grouped by single spaces or
# hyphens, not touching another digit; validated by the Luhn check.
CARD_PATTERN = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"


def _luhn_any(text: Column) -> Column:
    """Whether any run of 13 to 19 digits is a card number, whatever digits stand beside it after a space or hyphen."""
    found = F.lit(False)
    for more in range(12, 19):
        runs = F.regexp_extract_all(text, F.lit(rf"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{more}}})(?![0-9]))"), 1)
        found = found | F.exists(runs, lambda m: F.call_function("luhn_check", F.regexp_replace(m, r"[ -]", "")))
    return found


@dataclass(frozen=True)
class Detector:
    info_type: str
    category: str
    pattern: str
    validator: Callable[[Column], Column] | None = None
    sign: str = ""  # a character that every match holds; texts without it are not searched

    def contains(self, text: Column) -> Column:
        """True when the text holds at least one valid match; NULL text gives false."""
        hit = text.contains(self.sign) & text.rlike(self.pattern) if self.sign else text.rlike(self.pattern)
        if self.validator is not None:
            hit = F.when(hit, self.validator(text)).otherwise(hit)
        return F.coalesce(hit, F.lit(False))


DETECTORS = (
    Detector("EMAIL_ADDRESS", "PII", EMAIL_PATTERN, sign="@"),
    Detector("IPV4_ADDRESS", "NETWORK", IPV4_PATTERN, sign="."),
    Detector("CREDIT_CARD_NUMBER", "FINANCIAL", CARD_PATTERN, _luhn_any),
)

# Placeholders written over redacted values.
REDACTIONS = (("EMAIL_ADDRESS", "[EMAIL]"), ("IPV4_ADDRESS", "[IPV4]"))


def detector(info_type: str) -> Detector:
    for d in DETECTORS:
        if d.info_type == info_type:
            return d
    raise KeyError(info_type)


def count_matches(text: Column, pattern: str) -> Column:
    """Number of non-overlapping matches, left to right."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(pattern), 0)), F.lit(0))
