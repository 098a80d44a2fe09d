"""Groups of linked members against a union-find version, and what the linkage job refuses."""

import random

import pytest

from tandem.operators.linking import linked_groups, links_by_value
from tandem.operators.policy import PolicyError
from tandem.operators.sharing import share_provider_users
from tandem.plans.linkage import linked_identities
from tandem.sources.tables import Tables


def smallest_members(links):
    """Smallest member of each linked member's group, by union-find."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def found_groups(spark, links):
    with linked_groups(spark.createDataFrame(links, "a long, b long")) as groups:
        return {r.a: r.b for r in groups.collect()}


def test_groups_equal_union_find(spark):
    draw = random.Random(5)
    chain = list(range(1000, 1060))
    draw.shuffle(chain)
    links = [*zip(chain, chain[1:])]  # a long chain in mixed order
    links += [(5000, n) for n in range(4900, 5100)]  # one member with very many links, itself included
    links += [(draw.randrange(300), draw.randrange(300)) for _ in range(150)] * 2
    want = {x: low for x, low in smallest_members(links).items() if x != low}
    assert found_groups(spark, links) == want


def test_no_links(spark):
    assert found_groups(spark, []) == {} == found_groups(spark, [(3, 3)])


def test_links_by_value_are_few_and_ignore_null(spark):
    rows = [(n, "shared") for n in range(50)] * 2 + [(60, None), (61, None), (62, "alone"), (62, "alone")]
    links = links_by_value(spark.createDataFrame(rows, "member long, value string"), "member", "value")
    assert sorted(map(tuple, links.collect())) == [(n, 0) for n in range(1, 50)]


def test_links_need_both_members(spark, scratch):
    """An account or customer that is in no table links nobody."""
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    write("shop_users", [(1, "a"), (1, "old"), (2, "b"), (3, None), (4, None)], "id long, email string")
    write("wallet_users", [(7, "old"), (8, "B"), (9, None)], "provider_user_id long, email string")
    write("shop_orders", [(10, 2), (11, 3), (12, 4), (13, 99), (14, 4), (15, None)], "order_id long, user_id long")
    # Account 77 does not exist and paid for customers 3 and 4; customer 99 does not exist and was paid for by 8 and 9.
    write("wallet_transactions", [(10, 7), (11, 77), (12, 77), (13, 8), (13, 9), (14, 9), (14, 9), (15, 8)],
          "order_id long, provider_user_id long")
    got = linked_identities(spark, f"{scratch}/in", out=f"{scratch}/out")
    assert sorted(map(tuple, got.select("party", "member_id", "customers", "accounts", "lowest_customer_id", "lowest_account_id").collect())) == [
        ("merchant", 1, 2, 1, 1, 7), ("merchant", 2, 2, 1, 1, 7), ("merchant", 3, 1, 0, 3, None), ("merchant", 4, 1, 1, 4, 9),
        ("wallet", 7, 2, 1, 1, 7), ("wallet", 8, 0, 1, None, 8), ("wallet", 9, 1, 1, 4, 9)]


def test_clean_room_accounts_are_refused(spark, sf0001, scratch):
    view = share_provider_users(Tables(spark, sf0001).wallet_users, "test-salt")
    with pytest.raises(PolicyError):
        linked_identities(spark, sf0001, accounts=view, out=scratch)
