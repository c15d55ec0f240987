"""Percentiles, request peaks and suggested requests against plain versions,
on readings made up here."""

import math
import random
from datetime import datetime

import pytest

from martkit.operators.utilisation import request_sizing
from martkit.plans.peaks import DAY_NS, daily_peaks

SAMPLES = "app string, tick timestamp, cpu_pct double, memory_pct double"


def off_by(values, found, share):
    """How far the rank of `found` is from `share`, as a part of all values."""
    below, upto = sum(v < found for v in values), sum(v <= found for v in values)
    return max(below / len(values) - share, share - upto / len(values))


@pytest.mark.parametrize("slice_ns", [DAY_NS // 24, DAY_NS // 5000, 3 * DAY_NS])
def test_peaks_match_every_instant(spark, slice_ns):
    rng, rows = random.Random(4), []
    for _ in range(120):
        start = rng.choice([20, 21, 29]) * DAY_NS + rng.choice([0, 5, 10, DAY_NS - 1])
        rows.append((start, start + rng.choice([0, 5, DAY_NS - 1, 2 * DAY_NS]), rng.choice([0, 100, 250]), rng.randint(0, 9)))
    instants = {t for a, b, _, _ in rows for t in (a, b + 1)} | {d * DAY_NS for d in range(20, 33)}
    best = {}
    for t in sorted(instants):
        on = [r for r in rows if r[0] <= t <= r[1]]
        totals = len(on), sum(r[2] for r in on), sum(r[3] for r in on)
        pods, cpu, at, memory = best.get(t // DAY_NS, (0, -1, 0, 0))
        best[t // DAY_NS] = (max(pods, totals[0]), *((totals[1], t) if totals[1] > cpu else (cpu, at)), max(memory, totals[2]))
    periods = spark.createDataFrame(rows, "start bigint, stop bigint, cpu bigint, memory bigint")
    out = {(r.day - datetime(1970, 1, 1).date()).days: tuple(r)[1:] for r in daily_peaks(periods, slice_ns).collect()}
    assert out == {day: found for day, found in best.items() if found[0]}
    assert daily_peaks(periods.limit(0)).collect() == []


def test_suggested_requests(spark):
    """Two pods of one app: one restarts, the other reads its clock twice."""
    second, mib = 1_000_000_000, 1048576
    pods = {"p": [(0, 0, 5), (10, 4, 9), (20, 1, 7), (30, 3, 6)], "q": [(0, 0, 3), (0, 1, 3), (40, 9, 12.5)], "r": [(5, 5, 99)]}
    rows = [(datetime(2026, 1, 1), "app", pod, "executor" if pod != "r" else "driver", t * second, int(cpu * second),
             int(memory * mib), request, None) for pod, readings in pods.items()
            for (t, cpu, memory), request in zip(readings, ("500m", "2", "1", "bad"))]
    table = spark.createDataFrame(rows, "tick timestamp, app string, pod string, role string, time_ns bigint, "
                                        "cpu_usage_ns bigint, memory_bytes bigint, cpu_request string, memory_request string")
    used = elapsed = 0
    for readings in pods.values():
        for (t, cpu, _), (later, more, _) in zip(readings, readings[1:]):
            if later > t and more >= cpu:
                used, elapsed = used + more - cpu, elapsed + later - t
    row, = request_sizing(table).collect()  # the driver has a single reading, so no measured use
    assert (row.app, row.role, row.pods) == ("app", "executor", 2)
    assert row.cpu_mean_millicores == pytest.approx(1000 * used / elapsed)
    assert row.suggested_cpu_millicores == pytest.approx(1000 * used / elapsed / 0.75)
    assert row.suggested_memory_mib == math.ceil(12.5)
    assert (row.current_cpu_millicores, row.current_memory_mib) == (2000, 1024)
