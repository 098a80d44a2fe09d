"""The record that was valid at an event's time, against a plain search."""

import random
from datetime import datetime, timedelta

from tandem.operators.as_of import as_of_join
from tandem.plans import provisioning


def plain(events, records):
    out = []
    for n, key, at in events:
        valid = [r for r in records if r[0] == key and key is not None and at is not None and r[1] is not None and r[1] <= at]
        latest = max((r[1] for r in valid), default=None)
        out.append((n, key, at, {r[1:] for r in valid if r[1] == latest} or {(None, None, None)}))
    return out


def test_events_get_the_record_of_their_time(spark):
    draw = random.Random(8)
    start = datetime(1969, 12, 30)
    time = lambda: draw.choice([None, start + timedelta(hours=draw.randint(0, 240), microseconds=draw.randint(0, 1))])
    records = [(draw.choice([None, 1, 1, 2, 3]), time(), draw.choice(["x", None]), draw.choice(["y", "z"])) for _ in range(120)]
    events = [(i, draw.choice([None, 1, 1, 1, 2, 9]), time()) for i in range(300)]
    found = as_of_join(spark.createDataFrame(events, "n long, key long, at timestamp").repartition(5),
                       spark.createDataFrame(records + records[:9], "key long, since timestamp, a string, b string"), "key", "at", "since", ["a", "b"])
    rows = {r.n: r for r in found.collect()}
    assert found.columns == ["n", "key", "at", "since", "a", "b"] and found.count() == len(events)
    for n, key, at, possible in plain(events, records):
        assert (rows[n].key, rows[n]["at"]) == (key, at) and (rows[n].since, rows[n].a, rows[n].b) in possible


def test_orders_of_the_sample(spark, sf0001):
    rows = provisioning.orders_as_placed(spark, sf0001).collect()
    users = [(r.id, r.created_at, r.email, r.city, r.state, r.country) for r in spark.read.parquet(f"{sf0001}/shop_users.parquet").collect()]
    by_user = {}
    for u in users:
        by_user.setdefault(u[0], []).append(u)
    assert len(rows) == spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    for r in rows:
        valid = [u for u in by_user.get(r.user_id, ()) if u[1] <= r.ordered_at]
        latest = max((u[1] for u in valid), default=None)
        assert tuple(r)[3:] in ({u[1:] for u in valid if u[1] == latest} or {(None,) * 5})
