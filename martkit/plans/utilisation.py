"""Pod utilisation jobs over `pod_readings` and `resource_samples`, each a
function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.functions import resources
from martkit.operators import utilisation as util
from martkit.plans.oracle_sql import sql_round_half_away, sql_round_whole
from martkit.session import read_input

READINGS = "pod_readings"
SAMPLES_CSV = "resource_samples"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, READINGS)


def cpu_millicores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct CPU request text with its whole millicores."""
    values = readings(spark, data_dir).select("cpu_request").distinct()
    return values.select("cpu_request", resources.cpu_millicores("cpu_request").alias("cpu_millicores"))


_NUM = "([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"


def _cpu_sql(col: str) -> str:
    m = f"regexp_extract({col}, '^{_NUM}m$', 1)"
    c = f"regexp_extract({col}, '^{_NUM}$', 1)"
    return (f"CAST(CASE WHEN {col} IS NULL OR {col} = '' THEN 1000 "
            f"WHEN {m} <> '' THEN {sql_round_whole(f'CAST({m} AS DOUBLE)')} "
            f"WHEN {c} <> '' THEN {sql_round_whole(f'CAST({c} AS DOUBLE) * 1000.0')} END AS BIGINT)")


def _mem_sql(col: str) -> str:
    pat = f"'^{_NUM}(Ki|Mi|Gi|Ti)?$'"
    n = f"regexp_extract({col}, {pat}, 1)"
    s = f"regexp_extract({col}, {pat}, 3)"
    b = f"CAST({n} AS DOUBLE)"
    return (f"CAST(CASE WHEN {col} IS NULL OR {col} = '' THEN 1024 WHEN {n} = '' THEN NULL "
            f"WHEN {s} = '' THEN {sql_round_whole(f'{b} / 1048576.0')} "
            f"WHEN {s} = 'Ki' THEN {sql_round_whole(f'{b} / 1024.0')} "
            f"WHEN {s} = 'Mi' THEN {sql_round_whole(b)} "
            f"WHEN {s} = 'Gi' THEN {sql_round_whole(f'{b} * 1024.0')} "
            f"WHEN {s} = 'Ti' THEN {sql_round_whole(f'{b} * 1048576.0')} END AS BIGINT)")


CPU_MILLICORES_SQL = (
    f"SELECT cpu_request, {_cpu_sql('cpu_request')} AS cpu_millicores "
    "FROM (SELECT DISTINCT cpu_request FROM pod_readings)"
)


def memory_mib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct memory request text with its whole MiB."""
    values = readings(spark, data_dir).select("memory_request").distinct()
    return values.select("memory_request", resources.memory_mib("memory_request").alias("memory_mib"))


MEMORY_MIB_SQL = (
    f"SELECT memory_request, {_mem_sql('memory_request')} AS memory_mib "
    "FROM (SELECT DISTINCT memory_request FROM pod_readings)"
)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU rate samples per pod between consecutive readings."""
    return util.counter_rate(readings(spark, data_dir)).select(
        "app", "pod", "tick", "time_ns", "cpu_millicores", "memory_bytes"
    )


_STEPS_SQL = (
    "WITH ordered AS (SELECT *, "
    "lag(time_ns) OVER w AS prev_time, lag(cpu_usage_ns) OVER w AS prev_cpu FROM pod_readings "
    "WINDOW w AS (PARTITION BY app, pod ORDER BY time_ns, cpu_usage_ns, memory_bytes, tick, "
    "cpu_request NULLS FIRST, memory_request NULLS FIRST)), "
    "steps AS (SELECT *, CASE WHEN prev_time IS NULL THEN 'first' "
    "WHEN time_ns - prev_time <= 0 THEN 'clock' WHEN cpu_usage_ns - prev_cpu < 0 THEN 'reset' "
    "ELSE 'sample' END AS step FROM ordered) "
)
_SAMPLES_SQL = (
    _STEPS_SQL
    + ", samples AS (SELECT app, pod, tick, time_ns, "
    "CAST(cpu_usage_ns - prev_cpu AS DOUBLE) / CAST(time_ns - prev_time AS DOUBLE) * 1000.0 "
    "AS cpu_millicores, memory_bytes, cpu_request, memory_request FROM steps WHERE step = 'sample') "
)

COUNTER_RATE_SQL = (
    _SAMPLES_SQL + "SELECT app, pod, tick, time_ns, cpu_millicores, memory_bytes FROM samples"
)


def rate_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pod: readings and why some gave no rate."""
    return util.rate_rejections(readings(spark, data_dir))


RATE_REJECTIONS_SQL = (
    _STEPS_SQL
    + "SELECT app, pod, count(*) AS readings, CAST(count_if(step = 'first') AS BIGINT) AS first_readings, "
    "CAST(count_if(step = 'clock') AS BIGINT) AS clock_rejects, CAST(count_if(step = 'reset') AS BIGINT) AS counter_resets, "
    "CAST(count_if(step = 'sample') AS BIGINT) AS samples FROM steps GROUP BY app, pod"
)


def sample_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate sample: rounded use, converted requests and percentages."""
    return util.sample_utilisation(util.counter_rate(util.with_requests(readings(spark, data_dir))))


_UTIL_SQL = (
    _SAMPLES_SQL
    + ", conv AS (SELECT app, pod, tick, time_ns, "
    f"{sql_round_half_away('cpu_millicores', 3)} AS cpu_millicores, "
    f"{sql_round_half_away('CAST(memory_bytes AS DOUBLE) / 1048576.0', 3)} AS memory_mib, "
    f"{_cpu_sql('cpu_request')} AS cpu_alloc_millicores, "
    f"{_mem_sql('memory_request')} AS memory_alloc_mib FROM samples) "
)

SAMPLE_UTILISATION_SQL = (
    _UTIL_SQL
    + "SELECT *, "
    + sql_round_half_away("100.0 * cpu_millicores / CAST(nullif(cpu_alloc_millicores, 0) AS DOUBLE)", 2)
    + " AS cpu_pct, "
    + sql_round_half_away("100.0 * memory_mib / CAST(nullif(memory_alloc_mib, 0) AS DOUBLE)", 2)
    + " AS memory_pct FROM conv"
)


def tick_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and tick: CPU and memory use over requests (ratio of sums)."""
    return util.tick_utilisation(sample_utilisation(spark, data_dir))


_TICKS_SQL = (
    _UTIL_SQL
    + ", ticks AS (SELECT app, tick, count(*) AS pods, "
    "100.0 * CAST(sum(CAST(cpu_millicores AS DECIMAL(38,3))) AS DOUBLE) "
    "/ CAST(sum(cpu_alloc_millicores) AS DOUBLE) AS cpu_pct, "
    "100.0 * CAST(sum(CAST(memory_mib AS DECIMAL(38,3))) AS DOUBLE) "
    "/ CAST(sum(memory_alloc_mib) AS DOUBLE) AS memory_pct "
    "FROM conv WHERE cpu_alloc_millicores IS NOT NULL AND memory_alloc_mib IS NOT NULL "
    "GROUP BY app, tick HAVING sum(cpu_alloc_millicores) <> 0 AND sum(memory_alloc_mib) <> 0) "
)

TICK_UTILISATION_SQL = _TICKS_SQL + "SELECT * FROM ticks"


def utilisation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: ticks, mean and max of the tick percentages."""
    return util.utilisation_summary(tick_utilisation(spark, data_dir))


_SUMMARY_SELECT = (
    "SELECT app, count(*) AS ticks, avg(cpu_pct) AS cpu_pct_avg, max(cpu_pct) AS cpu_pct_max, "
    "avg(memory_pct) AS memory_pct_avg, max(memory_pct) AS memory_pct_max FROM ticks GROUP BY app"
)
UTILISATION_SUMMARY_SQL = _TICKS_SQL + _SUMMARY_SELECT


def utilisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings to per-app utilisation: rates, conversions, ticks, summary."""
    return util.utilisation_report(readings(spark, data_dir))


UTILISATION_REPORT_SQL = UTILISATION_SUMMARY_SQL


def request_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested CPU and memory requests per application and role, for a mean
    CPU use of 75 % of the request."""
    return util.request_sizing(readings(spark, data_dir), cpu_target=0.75)


REQUEST_SIZING_SQL = (
    _STEPS_SQL
    + f", sized AS (SELECT *, {_cpu_sql('cpu_request')} AS cpu, {_mem_sql('memory_request')} AS mem FROM steps), "
    "used AS (SELECT app, role, count(DISTINCT pod) FILTER (step = 'sample') AS pods, "
    "1000.0 * CAST(sum(cpu_usage_ns - prev_cpu) FILTER (step = 'sample') AS DOUBLE) "
    "/ CAST(sum(time_ns - prev_time) FILTER (step = 'sample') AS DOUBLE) AS mean_cpu, "
    "max(memory_bytes) AS bytes, max(cpu) AS cpu, max(mem) AS mem FROM sized GROUP BY app, role) "
    "SELECT app, role, pods, mean_cpu AS cpu_mean_millicores, mean_cpu / 0.75 AS suggested_cpu_millicores, "
    "CAST(ceil(bytes / 1048576.0) AS BIGINT) AS suggested_memory_mib, cpu AS current_cpu_millicores, "
    "mem AS current_memory_mib FROM used WHERE pods > 0"
)


def sample_csv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampler's CSV rows per app: ticks, mean and max percentages."""
    return util.sample_csv_summary(read_input(spark, data_dir, SAMPLES_CSV))


_N = "'^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"
SAMPLE_CSV_SUMMARY_SQL = (
    "WITH ok AS (SELECT timestamp, app, CAST(trim(cpu_millicores) AS DOUBLE) AS c, "
    "CAST(trim(memory_mib) AS DOUBLE) AS m, CAST(trim(cpu_alloc_millicores) AS DOUBLE) AS ca, "
    "CAST(trim(memory_alloc_mib) AS DOUBLE) AS ma FROM resource_samples WHERE "
    "timestamp IS NOT NULL AND app IS NOT NULL AND pod IS NOT NULL AND role IS NOT NULL AND "
    + " AND ".join(f"regexp_matches({c}, {_N})" for c in
                   ("cpu_millicores", "memory_mib", "cpu_alloc_millicores", "memory_alloc_mib"))
    + "), ticks AS (SELECT app, 100.0 * sum(c) / sum(ca) AS cpu_pct, 100.0 * sum(m) / sum(ma) AS memory_pct "
    "FROM ok GROUP BY app, timestamp HAVING sum(ca) <> 0 AND sum(ma) <> 0) "
    + _SUMMARY_SELECT
)
