"""Protecting customer data: de-identification, masking, row and column security, scans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.functions.detectors import DETECTORS, REDACTIONS, Detector, count_matches, detector
from tandem.functions.hashing import salted_hash


def deidentify(df: DataFrame, salt: str, keep: Sequence[str] = ("age", "country"),
               email: str = "email") -> DataFrame:
    """Replace the identifier by its salted hash and expose only the chosen columns."""
    return df.select(salted_hash(F.col(email), salt).alias("hashed_email"), *keep)


# Columns masked for readers other than the owner.
NULLED_FOR_ANALYSTS = ("first_name", "last_name", "street_address", "latitude", "longitude")


def mask_by_role(df: DataFrame, role: str, salt: str) -> DataFrame:
    """Mask customer columns at query time according to the reader's role.

    owner: unchanged. analyst: email hashed, names, street address and
    coordinates NULL, postal code cut to two characters and '***'. Any other
    role: as analyst with email NULL too. Names and types never change.
    """
    if role == "owner":
        return df
    types = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        col = F.col(name)
        if name == "email":
            value = salted_hash(col, salt) if role == "analyst" else F.lit(None)
        elif name in NULLED_FOR_ANALYSTS:
            value = F.lit(None)
        elif name == "postal_code":
            value = F.when(col.isNull(), F.lit(None)).otherwise(F.concat(F.substr(col, F.lit(1), F.lit(2)),
                                                                        F.lit("***")))
        else:
            exprs.append(col)
            continue
        exprs.append(value.cast(types[name]).alias(name))
    return df.select(*exprs)


def row_security(df: DataFrame, grants: DataFrame, reader: str, on: str = "country",
                 reader_col: str = "reader") -> DataFrame:
    """Rows whose `on` value is granted to the reader; no grant means no rows.

    A left-semi join: a grant listed twice does not duplicate rows and NULL
    never matches. The grant list is small and is broadcast by the adaptive
    planner when its measured size allows.
    """
    allowed = grants.where(F.col(reader_col) == F.lit(reader)).select(on).distinct()
    return df.join(allowed, on, "left_semi").select(*df.columns)


def allowed_columns(df: DataFrame, tags: DataFrame, table: str, granted: Iterable[str]) -> list[str]:
    """Columns all of whose tags are granted; untagged columns are allowed.

    The tag catalogue is metadata (a few rows per column), collected once.
    """
    granted = set(granted)
    rows = tags.where(F.col("table_name") == F.lit(table)).select("column_name", "tag").distinct().collect()
    blocked = {r["column_name"] for r in rows if r["tag"] not in granted}
    return [c for c in df.columns if c not in blocked]


def column_security(df: DataFrame, tags: DataFrame, table: str, granted: Iterable[str]) -> DataFrame:
    """Hide the columns whose sensitivity tags the reader's role lacks."""
    return df.select(*allowed_columns(df, tags, table, granted))


def scan_columns(df: DataFrame, table: str, detectors: Sequence[Detector] = DETECTORS,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Rows matching each detector in each string column, in one pass over the table.

    Returns (table_name, column_name, info_type, category, matches, rows,
    non_null) for every pair, zero matches included.
    """
    cols = list(columns) if columns is not None else [n for n, t in df.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"_nn_{c}"))
        for d in detectors:
            aggs.append(F.count_if(d.contains(F.col(c))).alias(f"_m_{c}_{d.info_type}"))
    counts = df.agg(*aggs)
    entries = []
    for c in cols:
        for d in detectors:
            entries.append(F.struct(
                F.lit(c).alias("column_name"),
                F.lit(d.info_type).alias("info_type"),
                F.lit(d.category).alias("category"),
                F.col(f"_m_{c}_{d.info_type}").alias("matches"),
                F.col(f"_nn_{c}").alias("non_null"),
            ))
    exploded = counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select(
        F.lit(table).alias("table_name"),
        "e.column_name",
        "e.info_type",
        "e.category",
        F.col("e.matches").cast("bigint").alias("matches"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("e.non_null").cast("bigint").alias("non_null"),
    )


def sensitive_columns(scan: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(column_name, tags) of columns where some detector matches at least min_share of values."""
    hits = scan.where((F.col("non_null") > 0) & (F.col("matches") >= F.col("non_null") * F.lit(Decimal(str(min_share)))))
    return hits.groupBy("column_name").agg(F.array_sort(F.collect_set("info_type")).alias("tags"))


def count_sensitive(df: DataFrame, table: str, detectors: Sequence[Detector] = DETECTORS) -> DataFrame:
    """Rows (`remaining`) whose value matches any detector, per string column, in one pass over the table."""
    cols = [n for n, t in df.dtypes if t == "string"]
    found = {c: reduce(Column.__or__, [d.contains(F.col(c)) for d in detectors]) for c in cols}
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, remaining long")
    counts = df.agg(*[F.count_if(hit).alias(c) for c, hit in found.items()])
    return counts.unpivot([], cols, "column_name", "remaining").select(F.lit(table).alias("table_name"), "column_name", "remaining")


def redact(text_col: str = "text", redactions=REDACTIONS):
    """Column expressions (redacted_text, redactions) replacing each match by its placeholder.

    Emails are replaced first, then IPv4 addresses in the result; matches are
    taken left to right without overlap.
    """
    text = F.col(text_col)
    count = F.lit(0)
    for info_type, placeholder in redactions:
        pattern = detector(info_type).pattern
        count = count + count_matches(text, pattern)
        text = F.regexp_replace(text, pattern, F.lit(placeholder.replace("$", r"\$")))
    return text, F.when(F.col(text_col).isNull(), F.lit(0)).otherwise(count).cast("bigint")
