"""CPU and memory utilisation from pod counter readings.

A sampler polls every pod once per round ("tick") and records the pod's
cumulative CPU time and its memory gauge. CPU use is the counter's slope
between consecutive readings of one pod; utilisation compares use with the
pod's requests, summed over the pods of an application in one tick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.functions.numbers import is_decimal_numeral, parse_number, round_half_away
from martkit.functions.resources import cpu_millicores, memory_mib

# Default time slice used to split one pod's readings over several tasks.
HOUR_NS = 3_600_000_000_000

# Exact sums of values with at most 3 decimals.
_EXACT = "decimal(38,3)"
# Exact packing of (time offset, counter) for the per-slice maximum.
_PACKED = "decimal(38,0)"
_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"

# Order of one pod's readings after (time, counter): readings equal on both
# are ordered by these, so the one that yields the sample is always the same.
TIE_BREAK = ("memory_bytes", "tick", "cpu_request", "memory_request")

FIRST = "first"
CLOCK = "clock"
RESET = "reset"
SAMPLE = "sample"


def reading_steps(
    readings: DataFrame,
    keys: Sequence[str] = ("app", "pod"),
    time: str = "time_ns",
    counter: str = "cpu_usage_ns",
    tie_break: Sequence[str] = TIE_BREAK,
    slice_ns: int = HOUR_NS,
) -> DataFrame:
    """Every reading with its predecessor's time and counter, and its class.

    Readings are ordered per pod by (time, counter, *tie_break); NULLs first. A pod may
    hold a large share of all readings (one driver alive for a year), so the
    window runs per (pod, time slice) rather than per pod: each slice gets
    the last reading of the pod's previous non-empty slice as an extra,
    marked row, which `lag` then sees as the predecessor of the slice's first
    reading. The carried rows come from a small per-slice aggregate.

    Adds prev_time, prev_counter and step ('first', 'clock', 'reset' or
    'sample'). A rejected reading still serves as the next one's predecessor.
    """
    keys = list(keys)
    order = [time, counter, *[c for c in tie_break if c in readings.columns]]
    # Integer division: exact for any nanosecond clock (a double quotient
    # would blur slice edges); monotonic in time, which is all the carry needs.
    base = readings.withColumn("_slice", F.expr(f"`{time}` div {int(slice_ns)}"))
    base = base.withColumn("_carried", F.lit(False))

    # Last reading of each (pod, slice), moved to the pod's next non-empty
    # slice. Only its time and counter matter to the next reading, so the
    # pair is packed into one exact decimal, (time offset in slice) * 2**64 +
    # (counter + 2**63), whose max a hash aggregate finds without sorting.
    offset = (F.col(time) - F.col("_slice") * F.lit(slice_ns)).cast(_PACKED)
    packed = offset * F.lit(_TWO_64).cast(_PACKED) + (
        F.col(counter).cast(_PACKED) + F.lit(_TWO_63).cast(_PACKED))
    tails = base.groupBy(*keys, "_slice").agg(F.max(packed.cast(_PACKED)).alias("_tail"))
    by_pod = Window.partitionBy(*keys).orderBy("_slice")
    tail_offset = F.floor(F.col("_tail") / F.lit(_TWO_64).cast(_PACKED))
    tail_counter = F.col("_tail") - tail_offset * F.lit(_TWO_64).cast(_PACKED) - F.lit(_TWO_63).cast(_PACKED)
    carried = (
        tails.withColumn("_next", F.lead("_slice").over(by_pod))
        .where(F.col("_next").isNotNull())
        .select(
            *keys,
            F.col("_next").alias("_slice"),
            (F.col("_slice") * F.lit(slice_ns) + tail_offset.cast("bigint")).alias(time),
            tail_counter.cast("bigint").alias(counter),
        )
        .withColumn("_carried", F.lit(True))
    )
    combined = base.unionByName(carried, allowMissingColumns=True)

    # Rows are sorted by the slice first: comparing numbers tells most of them apart without the pods' names.
    in_slice = Window.partitionBy("_slice", *keys).orderBy(
        *[F.col(c) for c in order], F.col("_carried").desc()
    )
    stepped = combined.select(
        "*",
        F.lag(time).over(in_slice).alias("prev_time"),
        F.lag(counter).over(in_slice).alias("prev_counter"),
    ).where(~F.col("_carried"))

    elapsed = F.col(time) - F.col("prev_time")
    delta = F.col(counter) - F.col("prev_counter")
    step = (
        F.when(F.col("prev_time").isNull(), F.lit(FIRST))
        .when(elapsed <= 0, F.lit(CLOCK))
        .when(delta < 0, F.lit(RESET))
        .otherwise(F.lit(SAMPLE))
    )
    return stepped.drop("_slice", "_carried").withColumn("step", step)


def step_rate(time: str = "time_ns", counter: str = "cpu_usage_ns") -> Column:
    """The millicores of a row of `reading_steps` that is a sample."""
    return (
        (F.col(counter) - F.col("prev_counter")).cast("double")
        / (F.col(time) - F.col("prev_time")).cast("double")
        * F.lit(1000.0)
    )


def counter_rate(
    readings: DataFrame,
    keys: Sequence[str] = ("app", "pod"),
    time: str = "time_ns",
    counter: str = "cpu_usage_ns",
    tie_break: Sequence[str] = TIE_BREAK,
    slice_ns: int = HOUR_NS,
) -> DataFrame:
    """Rate samples: delta counter / elapsed time * 1000 (ns of CPU per ns
    of wall time, in millicores). First readings, counter resets and
    non-positive elapsed time give no row."""
    steps = reading_steps(readings, keys, time, counter, tie_break, slice_ns)
    return (
        steps.where(F.col("step") == SAMPLE)
        .withColumn("cpu_millicores", step_rate(time, counter))
        .drop("prev_time", "prev_counter", "step")
    )


def rate_rejections(readings: DataFrame, slice_ns: int = HOUR_NS) -> DataFrame:
    """Per pod: readings, and how many were first readings, clock rejects,
    counter resets and samples."""
    steps = reading_steps(readings.select("app", "pod", "time_ns", "cpu_usage_ns",
                                          "memory_bytes"), slice_ns=slice_ns)
    return steps.groupBy("app", "pod").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("step") == FIRST).alias("first_readings"),
        F.count_if(F.col("step") == CLOCK).alias("clock_rejects"),
        F.count_if(F.col("step") == RESET).alias("counter_resets"),
        F.count_if(F.col("step") == SAMPLE).alias("samples"),
    )


BYTES_PER_MIB = 1048576.0


def with_requests(readings: DataFrame, cpu_default: int = 1000,
                  memory_default: int = 1024) -> DataFrame:
    """Add the requests as whole millicores and MiB. A narrow projection:
    done before the shuffle, it runs in the scan tasks, wherever they are."""
    return readings.withColumns({
        "cpu_alloc_millicores": cpu_millicores("cpu_request", cpu_default),
        "memory_alloc_mib": memory_mib("memory_request", memory_default),
    })


def sample_utilisation(samples: DataFrame, cpu_default: int = 1000,
                       memory_default: int = 1024) -> DataFrame:
    """Per rate sample: use rounded to 3 places, requests converted to whole
    millicores and MiB, and use as a percentage of request (2 places; NULL
    for a zero or unknown request, may exceed 100). Samples whose requests
    are already converted (`with_requests`) keep them."""
    if "cpu_alloc_millicores" not in samples.columns:
        samples = with_requests(samples, cpu_default, memory_default)
    converted = samples.select(
        "app", "pod", "tick", "time_ns",
        F.col("cpu_millicores").alias("_cpu"),
        (F.col("memory_bytes") / F.lit(BYTES_PER_MIB)).alias("_mem"),
        "cpu_alloc_millicores", "memory_alloc_mib",
    ).select(
        "app", "pod", "tick", "time_ns",
        round_half_away("_cpu", 3).alias("cpu_millicores"),
        round_half_away("_mem", 3).alias("memory_mib"),
        "cpu_alloc_millicores", "memory_alloc_mib",
    )
    cpu_ratio = F.try_divide(F.lit(100.0) * F.col("cpu_millicores"),
                             F.nullif(F.col("cpu_alloc_millicores"), F.lit(0)).cast("double"))
    mem_ratio = F.try_divide(F.lit(100.0) * F.col("memory_mib"),
                             F.nullif(F.col("memory_alloc_mib"), F.lit(0)).cast("double"))
    return converted.select(
        "*", cpu_ratio.alias("_cpu_pct"), mem_ratio.alias("_mem_pct")
    ).select(
        "app", "pod", "tick", "time_ns", "cpu_millicores", "memory_mib",
        "cpu_alloc_millicores", "memory_alloc_mib",
        round_half_away("_cpu_pct", 2).alias("cpu_pct"),
        round_half_away("_mem_pct", 2).alias("memory_pct"),
    )


def utilisation_report(readings: DataFrame, slice_ns: int = HOUR_NS) -> DataFrame:
    """Raw readings to per-app utilisation: requests converted in the scan
    stage, rates by one windowed pass, then two aggregations."""
    prepared = with_requests(readings.select(
        "app", "pod", "tick", "time_ns", "cpu_usage_ns", "memory_bytes", "cpu_request",
        "memory_request"))
    samples = counter_rate(prepared, slice_ns=slice_ns)
    return utilisation_summary(tick_utilisation(sample_utilisation(samples)))


def tick_utilisation(
    samples: DataFrame,
    group: Sequence[str] = ("app", "tick"),
    cpu: str = "cpu_millicores",
    memory: str = "memory_mib",
    cpu_alloc: str = "cpu_alloc_millicores",
    memory_alloc: str = "memory_alloc_mib",
    rounded: bool = True,
) -> DataFrame:
    """Per app and tick: samples, and CPU and memory use over requests as
    ratios of sums (not means of pod percentages). Samples with an unknown
    request are left out; ticks whose request sum is 0 give no row.

    Values that were `rounded` to 3 decimals are summed as exact decimals, so
    the ratio does not depend on the order in which tasks add rows; any other
    values keep all their digits and are summed as doubles.
    """
    number = _EXACT if rounded else "double"
    known = samples.where(F.col(cpu_alloc).isNotNull() & F.col(memory_alloc).isNotNull())
    sums = known.groupBy(*group).agg(
        F.count(F.lit(1)).alias("pods"),
        F.sum(F.col(cpu).cast(number)).cast("double").alias("_cpu"),
        F.sum(F.col(memory).cast(number)).cast("double").alias("_mem"),
        F.sum(F.col(cpu_alloc).cast(number)).cast("double").alias("_cpu_alloc"),
        F.sum(F.col(memory_alloc).cast(number)).cast("double").alias("_mem_alloc"),
    )
    return sums.where((F.col("_cpu_alloc") != 0) & (F.col("_mem_alloc") != 0)).select(
        *group,
        "pods",
        (F.lit(100.0) * F.col("_cpu") / F.col("_cpu_alloc")).alias("cpu_pct"),
        (F.lit(100.0) * F.col("_mem") / F.col("_mem_alloc")).alias("memory_pct"),
    )


def utilisation_summary(ticks: DataFrame, key: str = "app") -> DataFrame:
    """Per app: ticks, and the unweighted mean and max of the tick CPU and
    memory percentages."""
    return ticks.groupBy(key).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("cpu_pct").alias("cpu_pct_avg"),
        F.max("cpu_pct").alias("cpu_pct_max"),
        F.avg("memory_pct").alias("memory_pct_avg"),
        F.max("memory_pct").alias("memory_pct_max"),
    )


def request_sizing(readings: DataFrame, cpu_target: float = 0.75, cpu_default: int = 1000,
                   memory_default: int = 1024) -> DataFrame:
    """Per app and role with a rate sample: requests that fit the measured use,
    beside the greatest ones in force.

    CPU: the mean use over all sampled time, which should be `cpu_target` of
    the request. Memory: the smallest whole MiB that holds the greatest
    reading. Pods are summed up one by one first, so that counting them needs
    no rows of their own.
    """
    steps = reading_steps(with_requests(readings, cpu_default, memory_default).select(
        "app", "pod", "role", "time_ns", "cpu_usage_ns", "memory_bytes", "cpu_alloc_millicores", "memory_alloc_mib"))
    sampled = lambda late, early: F.sum(F.when(
        F.col("step") == SAMPLE, (F.col(late) - F.col(early)).cast("decimal(20,0)")))
    greatest = [F.max(c).alias(c) for c in ("memory_bytes", "cpu_alloc_millicores", "memory_alloc_mib")]
    pods = steps.groupBy("app", "role", "pod").agg(
        sampled("cpu_usage_ns", "prev_counter").alias("used"), sampled("time_ns", "prev_time").alias("elapsed"), *greatest)
    total = pods.groupBy("app", "role").agg(
        F.count("elapsed").alias("pods"), F.sum("used").alias("used"), F.sum("elapsed").alias("elapsed"), *greatest)
    mean = F.lit(1000.0) * F.col("used").cast("double") / F.col("elapsed").cast("double")
    return total.where("pods > 0").select(
        "app", "role", "pods", mean.alias("cpu_mean_millicores"), (mean / cpu_target).alias("suggested_cpu_millicores"),
        F.ceil(F.col("memory_bytes") / BYTES_PER_MIB).alias("suggested_memory_mib"),
        F.col("cpu_alloc_millicores").alias("current_cpu_millicores"),
        F.col("memory_alloc_mib").alias("current_memory_mib"))


SAMPLE_CSV_TEXT = ("timestamp", "app", "pod", "role")
SAMPLE_CSV_NUMBERS = ("cpu_millicores", "memory_mib", "cpu_alloc_millicores", "memory_alloc_mib")


def well_formed_samples(lines: DataFrame) -> DataFrame:
    """Sampler CSV rows that are whole: all eight fields present and the four
    numeric fields decimal numerals. Repeated header lines and lines cut
    short by a killed writer fail this test. Numbers become doubles."""
    ok = [F.col(c).isNotNull() for c in (*SAMPLE_CSV_TEXT, *SAMPLE_CSV_NUMBERS)]
    ok += [is_decimal_numeral(c) for c in SAMPLE_CSV_NUMBERS]
    cond = ok[0]
    for c in ok[1:]:
        cond = cond & c
    return lines.where(cond).select(
        *SAMPLE_CSV_TEXT,
        *[parse_number(c).alias(c) for c in SAMPLE_CSV_NUMBERS],
    )


def sample_csv_ticks(lines: DataFrame) -> DataFrame:
    """Per app and exact timestamp text: the tick's CPU and memory use over
    requests. Texts with other offsets stay separate groups."""
    return tick_utilisation(well_formed_samples(lines), group=("app", "timestamp"), rounded=False).drop("pods")


def sample_csv_summary(lines: DataFrame) -> DataFrame:
    """Per app: ticks, mean and max CPU and memory percentages."""
    return utilisation_summary(sample_csv_ticks(lines))
