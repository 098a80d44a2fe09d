"""Which columns single people out, and groups coarse enough that nobody stands out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.sources.storage import written_once


def latest_with_ties(records: DataFrame, key: str = "id", ts: str = "created_at") -> DataFrame:
    """The newest records of each key, all of them if several tie."""
    newest = Window.partitionBy(key).orderBy(F.desc_nulls_last(ts))
    return records.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")


def _singled_out(rows: DataFrame, key: str, columns: list[str], sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """For each column set, the keys with a combination of values that no other key has."""
    fields = {f"v{i}": c for i, c in enumerate(columns)}
    named = rows.select(F.col(key).alias("key"), *[F.col(c).alias(v) for v, c in fields.items()])
    of = {c: v for v, c in fields.items()}
    combos = named.groupingSets([[of[c] for c in s] for s in sets], *fields).agg(
        F.min("key").alias("one"), F.max("key").alias("other"), F.grouping_id().alias("set"))
    found = combos.where("one = other").groupBy("set").agg(F.count_distinct("one").alias("n")).collect()
    number = {sum(1 << len(columns) - 1 - i for i, c in enumerate(columns) if c not in s): s for s in sets}
    counts = {number[r.set]: r.n for r in found}
    return {s: counts.get(s, 0) for s in sets}


def risky_sets(rows: DataFrame, key: str, columns: Sequence[str], max_share: float) -> tuple[list[tuple[tuple[str, ...], int]], int]:
    """The smallest column sets that single out more than `max_share` of all keys, with the keys they single out, and all keys.

    More columns never single out fewer, so sets are tried by size and no risky one is extended.
    All sets of a size are counted in one job.
    """
    with written_once(rows.select(key, *columns), "disclosure") as path:
        rows = rows.sparkSession.read.parquet(path)
        people = rows.agg(F.count_distinct(key)).first()[0]
        risky, sets = [], [(c,) for c in sorted(columns)]
        while sets:
            counts = _singled_out(rows, key, sorted(columns), sets)
            risky += [(s, n) for s, n in counts.items() if n > Decimal(str(max_share)) * people]
            safe = {s for s in sets if counts[s] <= Decimal(str(max_share)) * people}
            wider = {tuple(sorted({*a, *b})) for a in safe for b in safe if a[:-1] == b[:-1] and a < b}
            sets = sorted(s for s in wider if all(part in safe for part in combinations(s, len(s) - 1)))
    return risky, people


# Stands for a missing age, which counts as the lowest.
NO_AGE = -(1 << 62)


def _best_split(stats: dict, k: int):
    """The most even allowed split of a group: ("age", highest age of the lower side), ("country", the one taken out) or None."""
    people = sum(stats["low"].values())
    splits, below, above = [], 0, people
    for age in sorted({*stats["low"], *stats["high"]}):
        below += stats["low"].get(age, 0)
        above -= stats["high"].get(age, 0)
        splits.append((min(below, above), "age", age))
    for country, n in stats["with"].items():
        splits.append((min(n, people - stats["only"].get(country, 0)), "country", country))
    best = max(splits, key=lambda s: (s[0], s[1] == "age"), default=(0,))
    return best[1:] if best[0] >= k else None


def anonymous_groups(people: DataFrame, unit: str, k: int) -> DataFrame:
    """Add age_from, age_to and countries to people (unit, age, country), so that each combination fits at least k distinct units.

    All people start as one group. While some group can be cut in two, by an age limit or by taking out one
    country, with at least k units on both sides, it is cut as evenly as possible; all groups are cut in the same pass.
    A unit with several records counts on each side where it has one. Passes read only the
    distinct sets of (age, country) that units have; the driver sees counts by age and country. Fewer than k units give no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = people.sparkSession
    people = people.withColumn("_age", F.coalesce(F.col("age").cast("long"), F.lit(NO_AGE)))
    sets = people.groupBy(unit).agg(F.sort_array(F.collect_set(F.struct(F.col("_age").alias("age"), "country"))).alias("cells"))
    sets = sets.groupBy("cells").agg(F.count("*").alias("n")).withColumn("set", F.monotonically_increasing_id())
    with written_once(sets, "age-country-sets") as path:
        cells = spark.read.parquet(path).select("set", "n", F.inline("cells"))
        places = [tuple(r) for r in cells.select("age", "country").distinct().collect()]
        total = spark.read.parquet(path).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        done, active = [], {0: places} if total >= k else {}
        while active:
            table = spark.createDataFrame([(g, *p) for g, own in active.items() for p in own], "group long, age long, country string")
            near = (cells["age"] == table["age"]) & cells["country"].eqNullSafe(table["country"])
            parts = cells.join(table, near).groupBy("group", "set", "n").agg(
                F.min(cells["age"]).alias("low"), F.max(cells["age"]).alias("high"), F.collect_set(F.struct(cells["country"])).alias("in"))
            no_age, no_country = F.lit(None).cast("long"), F.lit(None).cast("string")
            stat = lambda kind, age, country: F.struct(F.lit(kind).alias("kind"), age.alias("at"), country.alias("country"))
            stats = F.concat(F.array(stat("low", F.col("low"), no_country), stat("high", F.col("high"), no_country)),
                             F.transform("in", lambda c: stat("with", no_age, c["country"])),
                             F.transform(F.when(F.size("in") == 1, F.col("in")).otherwise(F.slice("in", 1, 0)), lambda c: stat("only", no_age, c["country"])))
            counts = parts.select("group", "n", F.inline(stats)).groupBy("group", "kind", "at", "country").agg(F.sum("n").alias("n"))
            by_group: dict = defaultdict(lambda: defaultdict(dict))
            for r in counts.collect():
                by_group[r.group][r.kind][r.at if r.kind in ("low", "high") else r.country] = r.n
            halves = []
            for group, own in active.items():
                split = _best_split(by_group[group], k)
                if split is None:
                    done.append(own)
                    continue
                side = (lambda p: p[0] <= split[1]) if split[0] == "age" else (lambda p: p[1] == split[1])
                halves += [[p for p in own if side(p)], [p for p in own if not side(p)]]
            active = dict(enumerate(halves))
    age = lambda a: None if a == NO_AGE else a
    rows = []
    for own in done:
        span = age(min(own)[0]), age(max(a for a, _ in own)), sorted({c for _, c in own if c is not None})
        rows += [(*place, *span) for place in own]
    named = spark.createDataFrame(rows, "_at long, _in string, age_from long, age_to long, countries array<string>")
    return people.join(named, (F.col("_age") == F.col("_at")) & F.col("country").eqNullSafe(F.col("_in"))).drop("_age", "_at", "_in")
