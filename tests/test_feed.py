"""Feed load: every validation rule, and the whole feed against a plain-Python reading."""

import datetime as dt
import json
import re

from tandem.plans.feed import load_feed
from tandem.sources.feed import good_payments, parse_feed, quarantined
from tandem.sources.tables import Tables

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def py_parse(line):
    """Reason (or None) and the typed record of one line, following the load's rules."""
    if line is None or line.strip(" \t\r\n") == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(f) is None for f in ("transaction_id", "order_id", "provider_user_id")):
        return "missing_required", None
    for f in ("order_id", "provider_user_id"):
        if not isinstance(obj[f], int) or isinstance(obj[f], bool):
            return "bad_type", None
    amount = obj.get("transaction_amount")
    if amount is not None:
        if isinstance(amount, bool):
            return "bad_type", None
        if isinstance(amount, (int, float)):
            amount = float(amount)
        elif isinstance(amount, str) and DEC.match(amount):
            amount = float(amount)
        else:
            return "bad_type", None
    ts = obj.get("transaction_timestamp")
    if ts is not None:
        if not isinstance(ts, str) or not ISO.match(ts):
            return "bad_type", None
        ts = dt.datetime.fromisoformat(ts.replace("z", "Z").replace("Z", "+00:00")).astimezone(UTC)
    tid, status = obj["transaction_id"], obj.get("status")
    if not isinstance(tid, str) or not (status is None or isinstance(status, str)):
        return "bad_type", None
    return None, (tid, obj["order_id"], obj["provider_user_id"], amount, ts, status)


def _feed(spark, lines):
    base = dt.datetime(2025, 9, 1, tzinfo=UTC)
    rows = [(f"wallet-feed/dt=2025-09-01/part-{i // 3}.jsonl", i + 1, line, base + dt.timedelta(minutes=i))
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_file string, line_no long, line string, received_at timestamp")


def test_text_around_an_object_is_malformed(spark):
    # Made-up feed lines: a good object with more text before or after it, and an amount too large for a number.
    good = '{"transaction_id": "t1", "order_id": 1, "provider_user_id": 2}'
    around = ["%s] junk", "%s],[{}", "%s,{}", "%s} junk", "%s},{}", '%s,"b":{}', "%s %s", "[%s]", "%s,", "x%s", "%s]", "%s}"]
    lines = [text.replace("%s", good) for text in around] + [f" {good} ", good[:-1] + ', "transaction_amount": 1e999}']
    reasons = [r._reason for r in parse_feed(_feed(spark, lines)).orderBy("line_no").collect()]
    assert reasons == ["malformed"] * len(around) + [None, "bad_type"]


def test_rules_on_made_up_lines(spark):
    # Made-up feed lines, one per rule.
    good = '{"transaction_id": "t1", "order_id": 1, "provider_user_id": 2, "transaction_amount": "12.50", ' \
           '"transaction_timestamp": "2025-09-01T10:00:00+02:00", "status": "Complete", "extra": 1}'
    lines = [
        good,
        good,
        "   ",
        "",
        '{"transaction_id": "t2", "order_id": 1',
        "[1, 2]",
        "42",
        '{"transaction_id": null, "order_id": 1, "provider_user_id": 2}',
        '{"order_id": 1, "provider_user_id": 2}',
        '{"transaction_id": "t3", "order_id": "A-1", "provider_user_id": 2}',
        '{"transaction_id": "t4", "order_id": 1.5, "provider_user_id": 2}',
        '{"transaction_id": "t5", "order_id": 1, "provider_user_id": 2, "transaction_amount": "ten"}',
        '{"transaction_id": "t6", "order_id": 1, "provider_user_id": 2, "transaction_timestamp": "2025-09-01"}',
        '{"transaction_id": "t7", "order_id": 7, "provider_user_id": 2}',
        '{"transaction_id": "t8", "order_id": 8, "provider_user_id": 2, "transaction_amount": 3, '
        '"transaction_timestamp": "2025-09-01 10:00:00.5Z"}',
    ]
    parsed = parse_feed(_feed(spark, lines))
    reasons = [r.reason for r in quarantined(parsed).orderBy("line_no").collect()]
    assert reasons == ["malformed", "malformed", "malformed", "missing_required", "missing_required",
                       "bad_type", "bad_type", "bad_type", "bad_type"]
    loaded = {r.transaction_id: r for r in good_payments(parsed).collect()}
    assert set(loaded) == {"t1", "t7", "t8"}
    assert loaded["t1"].transaction_amount == 12.5
    assert loaded["t1"].transaction_timestamp == dt.datetime(2025, 9, 1, 8, 0)
    assert loaded["t7"].transaction_amount is None and loaded["t7"].status is None
    assert loaded["t8"].transaction_timestamp == dt.datetime(2025, 9, 1, 10, 0, 0, 500000)


def test_whole_feed_matches_python_reading(spark, sf001, scratch):
    feed = Tables(spark, sf001).wallet_feed
    report = load_feed(spark, feed, scratch)
    rows = feed.collect()
    bad, good = [], {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.feed_file, r.line_no)):
        reason, rec = py_parse(r.line)
        if reason == "blank":
            continue
        if reason:
            bad.append((r.feed_file, r.line_no, reason))
        elif rec[0] not in good:
            good[rec[0]] = rec
    got_bad = sorted(tuple(x) for x in spark.read.parquet(report.quarantine_path).collect())
    assert got_bad == sorted(bad)
    got = {r.transaction_id: tuple(r) for r in spark.read.parquet(report.payments_path).collect()}
    assert set(got) == set(good)
    for tid, rec in good.items():
        g = got[tid]
        ts = rec[4].replace(tzinfo=None) if rec[4] else None
        assert g[:4] == rec[:4] and g[4] == ts and g[5] == rec[5]
    blanks = sum(1 for r in rows if py_parse(r.line)[0] == "blank")
    good_lines = sum(1 for r in rows if py_parse(r.line)[0] is None)
    assert good_lines + len(bad) + blanks == len(rows)
    assert report.loaded == len(good) and report.quarantined == len(bad)


def test_empty_feed_is_a_no_op(spark, scratch):
    empty = _feed(spark, []).limit(0)
    first = load_feed(spark, _feed(spark, ['{"transaction_id": "t", "order_id": 1, "provider_user_id": 2}']), scratch)
    again = load_feed(spark, empty, scratch)
    assert first.loaded == again.loaded == 1


def test_feed_lateness_matches_python(spark, sf001):
    from tandem.plans.quality import feed_lateness

    feed = Tables(spark, sf001).wallet_feed.collect()
    seen, per_day = set(), {}
    for r in sorted(feed, key=lambda r: (r.received_at, r.feed_file, r.line_no)):
        reason, rec = py_parse(r.line)
        if reason is not None:
            continue
        day = r.received_at.date()
        d = per_day.setdefault(day, [0, 0, None, 0])
        d[0] += 1
        if rec[4] is not None:
            hours = (r.received_at.replace(tzinfo=UTC) - rec[4]).total_seconds() / 3600
            d[1] += hours > 24
            d[2] = hours if d[2] is None else max(d[2], hours)
        d[3] += rec[0] in seen
        seen.add(rec[0])
    got = {r.received_date: r for r in feed_lateness(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, (lines, late, mx, again) in per_day.items():
        g = got[day]
        assert (g.lines, g.late_lines, g.redelivered) == (lines, late, again)
        assert (g.max_delay_hours is None and mx is None) or abs(g.max_delay_hours - mx) < 1e-6


def test_lines_that_are_almost_right(spark):
    """Made-up lines with one fault each, and the reasons written by hand."""
    good = '{"transaction_id":"t","order_id":1,"provider_user_id":2'
    lines = {
        good + "} " + good + "}": "malformed",
        good + "}, " + good + "}": "malformed",
        good + "} and more": "malformed",
        "{'transaction_id':'t','order_id':1,'provider_user_id':2}": "malformed",
        good + ',"transaction_amount":NaN}': "malformed",
        good + ',"transaction_amount":"NaN"}': "bad_type",
        good + ',"transaction_amount":"Infinity"}': "bad_type",
        '{"transaction_id":7,"order_id":1,"provider_user_id":2}': "bad_type",
        good + ',"status":{"a":1}}': "bad_type",
        good + ',"transaction_timestamp":"2025-09-01T10:00:00+02"}': None,
        good + ',"transaction_amount":"27.30"}': None,
    }
    rows = parse_feed(_feed(spark, list(lines))).orderBy("line_no").collect()
    assert {r.line: r._reason for r in rows} == lines
    assert rows[-2].transaction_timestamp.astimezone(UTC).hour in (8, 10) and rows[-1].transaction_amount == 27.3
