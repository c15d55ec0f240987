"""Lasting shifts in a pod's CPU use, while its readings stream in.

A pod's level is the median of its first samples. From then on, two sums
collect how far the use lies above or below the level; when one passes a
threshold, the use has shifted, and the next sample begins a new level.

The result depends on every earlier sample, and late readings change samples
long past. So each micro-batch stores the machine's state every few samples:
a changed sample sends the machine back to the last state before it, and what
was reported after that is replaced. A batch's table holds all shifts and
states that count, a small part of the samples, and is written under its id,
so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import round_half_away
from martkit.session import join
from martkit.streaming.rates import KEYS, RateState, changed_samples, current_samples

TABLE = "shifts"
#: Samples between two stored states of a pod.
STATE_EVERY = 1000
SCHEMA = ("app string, pod string, time_ns bigint, direction string, level_before bigint, "
          "first array<bigint>, level bigint, up bigint, down bigint")


@dataclass(frozen=True)
class Limits:
    """Samples that make a level, and in millicores what deviation is ignored
    and what sum of deviations makes a shift."""

    level_samples: int = 31
    slack: int = 100
    threshold: int = 1000


class Machine:
    """One pod's level and sums."""

    def __init__(self, limits: Limits, first=(), level=None, up=0, down=0):
        self.limits, self.first, self.level, self.up, self.down = limits, list(first), level, up, down

    def add(self, use: int) -> tuple[str, int] | None:
        """Takes the next sample; a shift gives its direction and the level before."""
        if self.level is None:
            self.first.append(use)
            if len(self.first) == self.limits.level_samples:
                self.level, self.first = sorted(self.first)[len(self.first) // 2], []
            return None
        self.up = max(0, self.up + use - self.level - self.limits.slack)
        self.down = max(0, self.down + self.level - use - self.limits.slack)
        if max(self.up, self.down) <= self.limits.threshold:
            return None
        shift = ("up" if self.up > self.limits.threshold else "down"), self.level
        self.__init__(self.limits)
        return shift

    def state(self) -> tuple:
        return list(self.first), self.level, self.up, self.down


def _run(limits: Limits):
    """Runs the machines over rows in order of pod and time. A row with a
    state sets its pod's machine, any other has the next `use`."""
    names = [column.split(" ")[0] for column in SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), *[pa.int64()] * 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pod, machine, last, seen = None, Machine(limits), None, 0
        state = lambda: (*pod, last, None, None, *machine.state())

        def written(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            out = []
            for app, name, time, use, first, level, up, down in zip(*(c.to_pylist() for c in batch.columns)):
                if (app, name) != pod:
                    if seen:
                        out.append(state())
                    pod, machine, seen = (app, name), Machine(limits), 0
                if first is not None:
                    machine = Machine(limits, first, level, up, down)
                    continue
                shift, last, seen = machine.add(use), time, seen + 1
                if shift:
                    out.append((app, name, time, *shift, None, None, None, None))
                if seen % STATE_EVERY == 0:
                    out.append(state())
            if out:
                yield written(out)
        if seen:
            yield written([state()])

    return run


def update_shifts(spark: SparkSession, batch_id: int, state: RateState, limits: Limits = Limits()) -> None:
    """Brings the shifts up to date with the samples that the batch changed."""
    table = join(state.root, TABLE)
    before = state.newest(spark, table, before=batch_id)
    known = (spark.createDataFrame([], SCHEMA) if before is None else
             spark.read.schema(SCHEMA).parquet(join(table, f"batch_id={before}")))
    changed = changed_samples(spark, state, batch_id).groupBy(*KEYS).agg(F.min("time_ns").alias("changed")).persist()
    try:
        usable = F.col("first").isNotNull() & (F.col("time_ns") < F.col("changed"))
        resumed = known.join(changed, KEYS).groupBy(*KEYS).agg(
            F.max(F.when(usable, F.col("time_ns"))).alias("resumed"), F.lit(True).alias("known"))
        starts = changed.join(resumed, KEYS, "left").persist()
        kept = known.join(starts, KEYS, "left").where(
            F.col("changed").isNull() | (F.col("time_ns") <= F.col("resumed")))
        columns = [*KEYS, "time_ns", "use", "first", "level", "up", "down"]
        states = kept.where((F.col("time_ns") == F.col("resumed")) & F.col("first").isNotNull()).withColumn(
            "use", F.lit(None).cast("bigint")).select(*columns)
        # What lies before every resumed state need not be read; a new pod has
        # nothing before its first change, one without a usable state starts over.
        begin = F.when(F.col("known").isNull(), F.col("changed") - 1).otherwise(F.coalesce("resumed", F.lit(-1 << 63)))
        low = starts.agg(F.min(begin)).first()[0]
        samples = current_samples(spark, state, pods=starts)
        if low is not None:
            samples = samples.where(F.col("time_ns") > low)
        later = samples.join(starts, KEYS).where(F.col("resumed").isNull() | (F.col("time_ns") > F.col("resumed")))
        use = round_half_away("cpu_millicores").cast("bigint").alias("use")
        rows = later.select(*KEYS, "time_ns", use).unionByName(states, allowMissingColumns=True).select(*columns)
        in_order = rows.repartition(*KEYS).sortWithinPartitions(*KEYS, "time_ns")
        found = in_order.mapInArrow(_run(limits), SCHEMA)
        state.write(kept.select(*known.columns).unionByName(found), table, batch_id)
    finally:
        changed.unpersist()
    state.drop_superseded(spark, table, batch_id - 2)  # a replay needs the one before


def current_shifts(spark: SparkSession, state: RateState) -> DataFrame:
    """`(app, pod, time_ns, direction, level_before)` of every shift so far."""
    table = join(state.root, TABLE)
    newest = state.newest(spark, table)
    rows = (spark.createDataFrame([], SCHEMA) if newest is None else
            spark.read.schema(SCHEMA).parquet(join(table, f"batch_id={newest}")))
    return rows.where("direction is not null").select(*KEYS, "time_ns", "direction", "level_before")
