"""Join events to the record that was valid when they happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def as_of_join(events: DataFrame, records: DataFrame, key: str, event_time: str, record_time: str, columns: Sequence[str]) -> DataFrame:
    """Add `columns` and `record_time` of the latest record of the same key that is not later than the event.

    Every event stays, with NULLs if it has no such record. Of records that tie, one supplies all
    columns. Each key's events are split by day, so that a key with very many of them is no
    group of its own: the last record before a day is carried into it as its first.
    """
    day = lambda time: F.floor(F.unix_micros(time) / DAY)
    own = records.where(F.col(key).isNotNull() & F.col(record_time).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(record_time).alias("_at")).agg(
        F.min(F.struct(F.col(record_time).alias("_time"), *columns)).alias("_record"))
    versions = own.withColumn("_day", day("_at"))
    asked = events.select(F.col(key).alias("_key"), day(F.col(event_time)).alias("_day")).where("_key is not null and _day is not null").distinct()

    # The last record of each day with records, carried to the later days with events.
    days = versions.groupBy("_key", "_day").agg(F.max_by("_record", "_at").alias("_last")).unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_record")).distinct().where("_record is not null")

    row = events.select(F.col(key).alias("_key"), day(F.col(event_time)).alias("_day"), F.col(event_time).alias("_at"), F.struct("*").alias("_event"))
    together = row.unionByName(versions, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    order = Window.partitionBy("_key", "_day").orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = together.withColumn("_record", F.last("_record", ignorenulls=True).over(order)).where("_event is not null")
    return found.select("_event.*", F.col("_record._time").alias(record_time), *[F.col(f"_record.{c}").alias(c) for c in columns])
