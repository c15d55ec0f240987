from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.operators import utilisation as util

READINGS = ("tick timestamp, app string, pod string, role string, time_ns bigint, "
            "cpu_usage_ns bigint, memory_bytes bigint, cpu_request string, memory_request string")
T0 = datetime(2026, 1, 1)
S = 1_000_000_000


def reading(pod, sec, cpu, mem=1048576, app="a", cpu_req="500m", mem_req="1Gi", tick_sec=None):
    tick = T0 + timedelta(seconds=tick_sec if tick_sec is not None else sec)
    return (tick, app, pod, "executor", sec * S + 5, cpu, mem, cpu_req, mem_req)


def brute_rates(rows):
    """Per pod, sort by (time, cpu, mem, tick, requests) and compare neighbours."""
    df = pd.DataFrame(rows, columns=["tick", "app", "pod", "role", "time_ns", "cpu", "mem",
                                     "creq", "mreq"])
    out = []
    for _, g in df.groupby(["app", "pod"]):
        g = g.sort_values(["time_ns", "cpu", "mem", "tick", "creq", "mreq"], na_position="first")
        prev = None
        for r in g.itertuples():
            if prev is not None:
                el, de = r.time_ns - prev.time_ns, r.cpu - prev.cpu
                if el > 0 and de >= 0:
                    out.append((r.app, r.pod, r.time_ns, de / el * 1000.0))
            prev = r
    return sorted(out)


# Made-up readings: a reset, a repeated reading, a step back in time, a late
# arrival, a pod with a single reading and a pod spanning several slices.
CASES = [
    reading("p1", 0, 0), reading("p1", 10, 5 * S), reading("p1", 20, 6 * S),
    reading("p1", 30, 1 * S),  # counter reset
    reading("p1", 40, 3 * S), reading("p1", 40, 3 * S),  # exact repeat
    reading("p1", 35, 2 * S),  # late, lands between 30 and 40
    reading("p2", 5, 100), reading("p2", 3, 50),  # arrives in reverse
    reading("p3", 7, 7),  # single reading
] + [reading("p4", 3600 * h + 17, h * 400 * S) for h in range(0, 30, 3)]


def test_counter_rate_matches_brute_force(spark):
    df = spark.createDataFrame(CASES, READINGS)
    for slice_ns in (util.HOUR_NS, 10 * S, 3 * 3600 * S):
        got = sorted((r.app, r.pod, r.time_ns, r.cpu_millicores)
                     for r in util.counter_rate(df, slice_ns=slice_ns).collect())
        want = brute_rates(CASES)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        for g, w in zip(got, want):
            assert g[3] == pytest.approx(w[3], rel=1e-12)


def test_rate_rejections_add_up(spark):
    df = spark.createDataFrame(CASES, READINGS)
    rej = {r.pod: r for r in util.rate_rejections(df, slice_ns=10 * S).collect()}
    p1 = rej["p1"]
    assert (p1.readings, p1.first_readings, p1.clock_rejects, p1.counter_resets, p1.samples) == \
        (7, 1, 1, 1, 4)
    for r in rej.values():
        assert r.readings == r.first_readings + r.clock_rejects + r.counter_resets + r.samples
    assert rej["p3"].first_readings == 1 and rej["p3"].samples == 0


def test_tick_utilisation_is_ratio_of_sums(spark):
    rows = [
        (T0, "a", "d", T0, 1, 100.0, 100.0, 1000, 1000),
        (T0, "a", "e", T0, 2, 900.0, 300.0, 1000, 0),
        (T0, "b", "f", T0, 3, 10.0, 10.0, 0, 100),
    ]
    df = spark.createDataFrame(rows, "t timestamp, app string, pod string, tick timestamp, "
                                     "time_ns bigint, cpu_millicores double, memory_mib double, "
                                     "cpu_alloc_millicores bigint, memory_alloc_mib bigint").drop("t")
    out = {r.app: r for r in util.tick_utilisation(df).collect()}
    assert set(out) == {"a"}
    assert out["a"].pods == 2
    assert out["a"].cpu_pct == pytest.approx(50.0) and out["a"].memory_pct == pytest.approx(40.0)
    summary = util.utilisation_summary(util.tick_utilisation(df)).first()
    assert summary.ticks == 1 and summary.cpu_pct_max == pytest.approx(50.0)


def test_sample_utilisation_rounding_and_zero_request(spark):
    rows = [reading("p", 0, 0, cpu_req="0"), reading("p", 1, 1_234_567, mem=1572864, cpu_req="0")]
    df = spark.createDataFrame(rows, READINGS)
    out = util.sample_utilisation(util.counter_rate(df)).first()
    assert out.cpu_millicores == 1.235 and out.memory_mib == 1.5
    assert out.cpu_alloc_millicores == 0 and out.cpu_pct is None
    assert out.memory_pct == pytest.approx(0.15)


def test_sample_csv_rejects_malformed_lines(spark):
    # Made-up sampler lines: a repeated header, a line cut short, a bad number.
    cols = list(util.SAMPLE_CSV_TEXT + util.SAMPLE_CSV_NUMBERS)
    rows = [
        ("2026-01-01T00:00:00+0300", "a", "p1", "driver", "100.000", "200.000", "1000", "1000"),
        ("2026-01-01T00:00:00+0300", "a", "p2", "executor", "300.000", "200.000", "1000", "1000"),
        ("2026-01-01T00:00:00+0000", "a", "p1", "driver", "50.000", "100.000", "500", "1000"),
        tuple(cols),
        ("2026-01-01T00:00:05+0300", "a", "p1", "driver", "12.5", None, None, None),
        ("2026-01-01T00:00:05+0300", "a", "p1", "driver", "abc", "1", "1", "1"),
        ("2026-01-01T00:00:09+0300", "b", "p9", "driver", "1.0", "1.0", "0", "0"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    out = {r.app: r for r in util.sample_csv_summary(df).collect()}
    assert set(out) == {"a"}
    assert out["a"].ticks == 2
    assert out["a"].cpu_pct_max == pytest.approx(20.0)
    assert out["a"].cpu_pct_avg == pytest.approx(15.0)
    assert out["a"].memory_pct_avg == pytest.approx(15.0)


readings_st = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 40), st.integers(0, 30),
              st.integers(0, 3)),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(readings_st, st.sampled_from([3, 7, 3600]))
def test_counter_rate_property(spark, raw, slice_sec):
    # Made-up readings: seconds, counter in seconds (resets happen), memory.
    rows = [reading(p, sec, cpu * S, mem=1048576 * (1 + m)) for p, sec, cpu, m in raw]
    df = spark.createDataFrame(rows, READINGS)
    got = sorted((r.app, r.pod, r.time_ns, round(r.cpu_millicores, 9))
                 for r in util.counter_rate(df, slice_ns=slice_sec * S).collect())
    want = [(a, p, t, round(v, 9)) for a, p, t, v in brute_rates(rows)]
    assert got == want
    rej = util.rate_rejections(df, slice_ns=slice_sec * S).collect()
    assert sum(r.samples for r in rej) == len(want)
    assert sum(r.readings for r in rej) == len(rows)


def test_readings_are_sorted_by_time_slice_before_names(spark):
    """Comparing the pods' long names for every pair of readings is slow."""
    rows = spark.range(10).selectExpr("'a' AS app", "'p' AS pod", "id AS time_ns", "id AS cpu_usage_ns")
    plan = util.reading_steps(rows)._jdf.queryExecution().executedPlan().toString()
    sorts = [line.split("Sort [")[1] for line in plan.splitlines() if "Sort [" in line and "time_ns" in line]
    assert sorts and all(s.startswith("_slice") for s in sorts)
