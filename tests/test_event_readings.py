"""Counter rates on readings derived from the `events` table: one pod per
user, a cumulative counter that restarts every fiftieth event. The rate job
must find exactly one first reading per pod, every restart as a negative
delta, and a sample for every other reading."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.operators import utilisation as util


def event_readings(events):
    # Made-up readings: the counter is a rule of the event values.
    order = Window.partitionBy("user_id").orderBy("ts", "event_id")
    restarts = F.sum(F.when(F.col("event_id") % 50 == 0, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    step = (F.round(F.col("value") * 100) * F.lit(1_000_000_000)).cast("bigint")
    with_seg = events.withColumn("seg", restarts).withColumn("step", step)
    running = Window.partitionBy("user_id", "seg").orderBy("ts", "event_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return with_seg.select(
        F.date_trunc("hour", F.col("ts").cast("timestamp")).alias("tick"),
        (F.col("user_id") % 3).cast("string").alias("app"),
        F.col("user_id").cast("string").alias("pod"),
        F.lit("executor").alias("role"),
        (F.unix_micros(F.col("ts").cast("timestamp")) * 1000).alias("time_ns"),
        F.sum("step").over(running).alias("cpu_usage_ns"),
        (F.abs(F.col("value")) * 1_000_000).cast("bigint").alias("memory_bytes"),
        F.lit("500m").alias("cpu_request"),
        F.lit("1Gi").alias("memory_request"),
    )


def test_event_readings_counts(spark, sf_small):
    readings = event_readings(spark.read.parquet(f"{sf_small}/events.parquet"))
    assert readings.count() == 1000
    rej = util.rate_rejections(readings).agg(
        F.sum("first_readings").alias("first"), F.sum("counter_resets").alias("resets"),
        F.sum("clock_rejects").alias("clock"), F.sum("samples").alias("samples")).first()
    assert (rej.first, rej.resets, rej.samples) == (15, 19, 966)
    assert util.counter_rate(readings).count() == 966
