"""Masking, row and column security, sensitive-data scans and redaction."""

import base64
import hashlib

import regex
from pyspark.sql import functions as F

from tandem.functions.detectors import DETECTORS, detector
from tandem.operators.protect import column_security, mask_by_role, redact, row_security, scan_columns
from tandem.plans import governance
from tandem.sources.tables import Tables

SALT = "test-salt"

# Python renderings of the detectors for brute-force checks.
PY_EMAIL = regex.compile(r"(?i)[\p{L}\p{Nd}._%+-]+@(?:[\p{L}\p{Nd}-]+\.)+\p{L}{2,}")
PY_IPV4 = regex.compile(r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}"
                        r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9.])")
PY_CARD = regex.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])")


def luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2:
            d = d * 2 - 9 if d > 4 else d * 2
        total += d
    return total % 10 == 0


def py_contains(info_type, text):
    if text is None:
        return False
    if info_type == "EMAIL_ADDRESS":
        return PY_EMAIL.search(text) is not None
    if info_type == "IPV4_ADDRESS":
        return PY_IPV4.search(text) is not None
    return any(luhn(m.replace(" ", "").replace("-", "")) for m in PY_CARD.findall(text))


def _users(spark):
    # Made-up customer records for the test.
    return spark.createDataFrame(
        [(1, "Ann", "Lee", "ann@example.com", "12345", 1.5, "France"),
         (2, "Bo", "Kim", None, None, None, None),
         (3, "Cy", "Ng", "cy@example.com", "9", 2.5, "Japan")],
        "id long, first_name string, last_name string, email string, postal_code string, latitude double, "
        "country string",
    )


def test_mask_roles(spark):
    users = _users(spark)
    assert mask_by_role(users, "owner", SALT).collect() == users.collect()
    analyst = mask_by_role(users, "analyst", SALT)
    assert analyst.schema == users.schema
    r = analyst.collect()
    expected = base64.b64encode(hashlib.sha256(("ann@example.com" + SALT).encode()).digest()).decode()
    assert r[0].email == expected
    assert (r[0].first_name, r[0].last_name, r[0].latitude, r[0].postal_code) == (None, None, None, "12***")
    assert (r[1].postal_code, r[1].email) == (None, None)
    assert r[2].postal_code == "9***"
    other = mask_by_role(users, "Analyst", SALT).collect()
    assert all(x.email is None for x in other)


def test_row_security(spark):
    users = _users(spark)
    grants = spark.createDataFrame(
        [("emea", "France"), ("emea", "France"), ("apac", "Japan"), ("apac", "france")], "reader string, country string"
    )
    assert [r.id for r in row_security(users, grants, "emea").collect()] == [1]
    assert row_security(users, grants, "nobody").count() == 0
    assert row_security(users, grants, "emea").columns == users.columns


def test_column_security(spark):
    users = _users(spark)
    tags = spark.createDataFrame(
        [("t", "email", "pii.email"), ("t", "email", "join.key"), ("t", "id", "identifier"),
         ("t", "id", "identifier"), ("t", "latitude", "pii.geo"), ("other", "country", "pii.x")],
        "table_name string, column_name string, tag string",
    )
    out = column_security(users, tags, "t", ["identifier", "join.key"])
    assert out.columns == ["id", "first_name", "last_name", "postal_code", "country"]


def test_detectors_on_made_up_text(spark):
    # Made-up text with invented addresses and test card numbers.
    texts = [
        "mail me at jo.doe+x@mail.example.org today",
        "no at sign here",
        "ip 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5",
        "card 4111 1111 1111 1111 ok",
        "card 4111-1111-1111-1112 bad",
        "nums 12345678901234567890123",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for d in DETECTORS:
        got = [r.hit for r in df.select(d.contains(F.col("text")).alias("hit")).collect()]
        assert got == [py_contains(d.info_type, t) for t in texts], d.info_type


def test_document_scan_matches_brute_force(spark, sf001):
    docs = Tables(spark, sf001).documents
    got = {r.info_type: r.matches for r in governance.pii_scan_documents(spark, sf001).collect()}
    texts = [r.text for r in docs.select("text").collect()]
    expected = {d.info_type: sum(py_contains(d.info_type, t) for t in texts) for d in DETECTORS}
    assert got == {k: v for k, v in expected.items() if v}
    rows = {r.rows for r in governance.pii_scan_documents(spark, sf001).collect()}
    assert rows == {len(texts)}


def test_table_scan_finds_emails_and_counts_rows(spark, sf001):
    scan = {(r.table_name, r.column_name, r.info_type): (r.matches, r.rows)
            for r in governance.pii_scan_tables(spark, sf001).collect()}
    t = Tables(spark, sf001)
    emails = [r.email for r in t.shop_users.select("email").collect()]
    assert scan[("shop_users", "email", "EMAIL_ADDRESS")] == (
        sum(py_contains("EMAIL_ADDRESS", e) for e in emails), len(emails))


def test_redaction_law_and_counts(spark, sf001):
    docs = Tables(spark, sf001).documents
    text, count = redact("text")
    out = docs.select("doc_id", "text", text.alias("r"), count.alias("n")).collect()
    for row in out:
        if row.text is None:
            assert row.r is None and row.n == 0
            continue
        step = PY_EMAIL.subn("[EMAIL]", row.text)
        final = PY_IPV4.subn("[IPV4]", step[0])
        assert row.r == final[0]
        assert row.n == step[1] + final[1]
        assert not PY_EMAIL.search(row.r) and not PY_IPV4.search(row.r)


def test_scan_and_restrict_reports_tags(spark, sf001, scratch):
    out = governance.scan_and_restrict_columns(spark, sf001, tags_out=f"{scratch}/tags")
    assert "email" not in out.columns and "country" in out.columns
    tags = spark.read.parquet(f"{scratch}/tags").collect()
    assert [tuple(r) for r in tags] == [("shop_users", "email", "EMAIL_ADDRESS")]


def test_scan_columns_reports_zero_matches(spark):
    df = spark.createDataFrame([("plain",), (None,)], "note string")
    rows = scan_columns(df, "t").collect()
    assert {r.info_type for r in rows} == {d.info_type for d in DETECTORS}
    assert all(r.matches == 0 and r.rows == 2 and r.non_null == 1 for r in rows)
    assert detector("EMAIL_ADDRESS").category == "PII"
