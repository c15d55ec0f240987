"""The most CPU and memory that pods request at the same time.

Every pod holds its requests from its first to its last reading. A sweep over
these periods adds requests where pods start and takes them away where pods
end; the running totals are carried from one time slice to the next, so no
task sees more than one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.operators.utilisation import HOUR_NS, with_requests
from martkit.plans.utilisation import _cpu_sql, _mem_sql
from martkit.session import read_input

DAY_NS = 24 * HOUR_NS
TOTALS = ["pods", "cpu", "memory"]


def pod_periods(readings: DataFrame) -> DataFrame:
    """Per pod: first and last reading, and its greatest requests (0 if none is known)."""
    held = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint")
    return with_requests(readings.select("app", "pod", "time_ns", "cpu_request", "memory_request")).groupBy("app", "pod").agg(
        F.min("time_ns").alias("start"), F.max("time_ns").alias("stop"),
        held("cpu_alloc_millicores").alias("cpu"), held("memory_alloc_mib").alias("memory"))


def running_totals(periods: DataFrame, slice_ns: int = HOUR_NS) -> DataFrame:
    """`(time_ns, pods, cpu, memory)`: the totals from every instant at which
    they change, and at the start of every day in between. Both ends of a
    period belong to it."""
    move = lambda time, sign: F.struct(time.alias("time_ns"), F.lit(sign).cast("bigint").alias("pods"),
                                       (sign * F.col("cpu")).alias("cpu"), (sign * F.col("memory")).alias("memory"))
    moves = periods.select(F.inline(F.array(move(F.col("start"), 1), move(F.col("stop") + 1, -1))))
    span = periods.agg(F.expr(f"min(start) div {DAY_NS}").alias("low"), F.expr(f"max(stop) div {DAY_NS}").alias("high"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in TOTALS]
    starts = F.transform(F.sequence("low", "high"), lambda day: day * DAY_NS)
    days = span.where("low is not null").select(F.explode(starts).alias("time_ns"), *nothing)
    changes = moves.unionByName(days).groupBy("time_ns").agg(*[F.sum(c).alias(c) for c in TOTALS]).withColumn(
        "_slice", F.expr(f"time_ns div {slice_ns}"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row a slice
    carried = changes.groupBy("_slice").agg(*[F.sum(c).alias(c) for c in TOTALS]).select(
        F.col("_slice").alias("_at"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in TOTALS])
    within = Window.partitionBy("_slice").orderBy("time_ns")
    return changes.join(carried, F.col("_slice") == F.col("_at")).select(
        "time_ns", *[(F.sum(c).over(within) + F.col(f"_{c}")).alias(c) for c in TOTALS])


def daily_peaks(periods: DataFrame, slice_ns: int = HOUR_NS) -> DataFrame:
    """Per UTC day with a running pod: the greatest number of pods, CPU and
    memory requested at one instant, and the first instant of the CPU peak."""
    days = running_totals(periods, slice_ns).groupBy(F.expr(f"time_ns div {DAY_NS}").alias("_day")).agg(
        F.max("pods").alias("peak_pods"), F.max(F.struct("cpu", (-F.col("time_ns")).alias("early"))).alias("_cpu"),
        F.max("memory").alias("peak_memory_mib"))
    return days.where("peak_pods > 0").select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "peak_pods",
        F.col("_cpu.cpu").alias("peak_cpu_millicores"), (-F.col("_cpu.early")).alias("peak_cpu_time_ns"), "peak_memory_mib")


def peak_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's greatest total of requests held by the stored pods."""
    return daily_peaks(pod_periods(read_input(spark, data_dir, "pod_readings")))


PEAK_REQUESTS_SQL = f"""
WITH pods AS (SELECT min(time_ns) AS start, max(time_ns) AS stop,
    coalesce(max({_cpu_sql('cpu_request')}), 0) AS cpu, coalesce(max({_mem_sql('memory_request')}), 0) AS memory
    FROM pod_readings GROUP BY app, pod),
days AS (SELECT unnest(range(min(start) // {DAY_NS}, max(stop) // {DAY_NS} + 1)) AS day FROM pods),
instants AS (SELECT start AS t FROM pods UNION SELECT day * {DAY_NS} FROM days UNION SELECT stop + 1 FROM pods),
totals AS (SELECT t, t // {DAY_NS} AS day, count(start) AS pods, coalesce(sum(cpu), 0) AS cpu,
    coalesce(sum(memory), 0) AS memory FROM instants LEFT JOIN pods ON t BETWEEN start AND stop GROUP BY t)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(pods) AS peak_pods, CAST(max(cpu) AS BIGINT) AS peak_cpu_millicores,
    arg_max(t, (cpu, -t)) AS peak_cpu_time_ns, CAST(max(memory) AS BIGINT) AS peak_memory_mib
FROM totals GROUP BY totals.day HAVING max(pods) > 0
"""
