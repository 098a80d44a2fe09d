"""The wallet's JSON-lines payment feed: validation, typing, quarantine, de-duplication.

Each feed row holds one line of text. A line is read as the only item of a JSON
array and as the only field of a JSON object. A parser stops at the bracket that closes
what it reads, so text after an early closing bracket passes one of them at most.
Values keep their JSON types until they are checked against the declared ones.
No Python runs per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENT_FIELDS = ("transaction_id", "order_id", "provider_user_id", "transaction_amount",
                  "transaction_timestamp", "status")
REQUIRED_FIELDS = ("transaction_id", "order_id", "provider_user_id")

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("provider_user_id", T.LongType(), False),
    T.StructField("transaction_amount", T.DoubleType(), True),
    T.StructField("transaction_timestamp", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
])

# A decimal number written as text, such as "27.30".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ISO 8601 date and time, T or a space between them, with Z or an offset.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def _instant(text: Column) -> Column:
    """UTC instant of an ISO text with zone; NULL if it does not parse."""
    iso = F.regexp_replace(text, " ", "T")
    iso = F.regexp_replace(iso, "(T.*[+-][0-9]{2}):?([0-9]{2})$", "$1:$2")
    iso = F.regexp_replace(iso, "(T.*[+-][0-9]{2})$", "$1:00")
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(iso))


def parse_feed(feed: DataFrame, line: str = "line") -> DataFrame:
    """Add `_blank`, `_reason` (NULL for good lines) and the typed payment fields."""
    raw = F.col(line)
    trimmed = F.btrim(raw, F.lit(" \t\r\n"))
    blank = raw.isNull() | (F.length(trimmed) == 0)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedFieldNames": "false"}
    items = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<map<string,variant>>", strict)
    field = F.from_json(F.concat(F.lit('{"line":'), raw, F.lit("}")), "map<string,variant>", strict)
    parsed = feed.select("*", blank.alias("_blank"), items.alias("_items"), (F.size(field) == 1).alias("_alone"))
    fields = F.when(F.col("_alone") & (F.size("_items") == 1), F.col("_items")[0])
    values = [fields[name].alias(name) for name in PAYMENT_FIELDS]
    parsed = parsed.select(*feed.columns, "_blank", fields.isNotNull().alias("_object"), F.struct(*values).alias("_v"))

    def value(field: str, json_types: str, spark_type: str) -> Column:
        """The field's value if it has one of the JSON types."""
        v = F.col(f"_v.{field}")
        return F.when(F.schema_of_variant(v).rlike(f"^({json_types})"), F.try_variant_get(v, "$", spark_type))

    def given(field: str) -> Column:
        v = F.col(f"_v.{field}")
        return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))

    amount_text = value("transaction_amount", "STRING", "string")
    amount = F.coalesce(value("transaction_amount", "BIGINT|DOUBLE|FLOAT|DECIMAL", "double"),
                        F.when(amount_text.rlike(DECIMAL_TEXT), amount_text.try_cast("double")))
    typed = {
        "transaction_id": value("transaction_id", "STRING", "string"),
        "order_id": value("order_id", "BIGINT", "bigint"),
        "provider_user_id": value("provider_user_id", "BIGINT", "bigint"),
        "transaction_amount": F.when(F.abs(amount) < float("inf"), amount),  # too large a number reads as infinity
        "transaction_timestamp": _instant(value("transaction_timestamp", "STRING", "string")),
        "status": value("status", "STRING", "string"),
    }
    missing = reduce(Column.__or__, [~given(f) for f in REQUIRED_FIELDS])
    bad_type = reduce(Column.__or__, [given(f) & typed[f].isNull() for f in PAYMENT_FIELDS])
    reason = (
        F.when(F.col("_blank"), F.lit(None))
        .when(~F.col("_object"), F.lit("malformed"))
        .when(missing, F.lit("missing_required"))
        .when(bad_type, F.lit("bad_type"))
    )
    return parsed.select(*feed.columns, "_blank", reason.alias("_reason"), *[c.alias(f) for f, c in typed.items()])


def good_payments(parsed: DataFrame) -> DataFrame:
    """Good lines, one per transaction_id: the earliest received, then smallest file and line."""
    good = parsed.where(~F.col("_blank") & F.col("_reason").isNull())
    w = Window.partitionBy("transaction_id").orderBy("received_at", "feed_file", "line_no")
    first = good.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    return first.select(*PAYMENT_FIELDS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Bad lines with the first reason that applies; blank lines are not listed."""
    return parsed.where(F.col("_reason").isNotNull()).select("feed_file", "line_no", F.col("_reason").alias("reason"))
