"""Joins each row with the event in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY_SECONDS = 86_400


def _slice(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)).cast("bigint")


def join_as_of(rows: DataFrame, time: str, events: DataFrame, since: str, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """`rows` with the columns of the newest of `events` whose `since` is not
    after the row's `time`, or nulls where there is none.

    Both times are timestamps, `since` occurs once, and no column name is
    in both tables. The timeline is cut into slices. Each slice holds its own
    events and the one in force when it begins, every event up to the next
    one's time, so a row meets exactly one. Only one row per slice passes
    through a single window; events that all fall into one slice, or rows that
    do, can be split by the join.
    """
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    dated = events.where(F.col(since).isNotNull()).select(
        _slice(F.col(since), slice_seconds).alias("_slice"), F.col(since).alias("_since"), event.alias("_event"))
    placed = rows.withColumn("_slice", _slice(F.col(time), slice_seconds))
    # Slices of either side, with their last event: the one that later slices begin with.
    newest = dated.groupBy("_slice").agg(F.max_by("_event", "_since").alias("_event"))
    slices = placed.select("_slice").where("_slice is not null").distinct().join(newest, "_slice", "full")
    before = F.last("_event", ignorenulls=True).over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    carried = slices.select("_slice", before.alias("_event")).where("_event is not null").select(
        "_slice", F.col("_event")[since].alias("_since"), "_event")
    until = F.lead("_since").over(Window.partitionBy("_slice").orderBy("_since"))
    periods = dated.unionByName(carried).withColumn("_until", until).withColumnRenamed("_slice", "_at")
    fits = ((F.col("_slice") == F.col("_at")) & (F.col("_since") <= F.col(time))
            & (F.col("_until").isNull() | (F.col(time) < F.col("_until"))))
    return placed.join(periods, fits, "left").select(*[f"`{c}`" for c in rows.columns], "_event.*")
