"""Product history, guarded refreshes and mart changes on rows made up here."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from martkit.contract import NUTRITION
from martkit.plans.changes import mart_changes, mart_rows
from martkit.plans.guarded import MART_TABLE, accepts, refresh_guarded
from martkit.plans.product_history import mart_at, store_history, validity_periods
from martkit.sources.tables import ParquetStore

COLUMNS = ["run_id", *NUTRITION.required]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def made_up_snapshots(runs=6):
    """Rows that stay, leave, return, change or repeat; one run has no valid row."""
    rng = random.Random(7)
    products = [(rng.choice([None, str(i)]), f" name {i % 5} ", rng.choice(["A", None]),
                 *[rng.choice(["1", "1.0", "2.50", "2.5", "n/a" if i % 8 == 0 else "3"]) for _ in NUTRITION.features])
                for i in range(16)]
    rows = [(f"run{r}", *p) for r in range(runs) for p in products for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    return [r for r in rows if r[0] != "run3"] + [("run3", "x", "y", "z", *["bad"] * len(NUTRITION.features))]


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(made_up_snapshots(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def marts(snapshots):
    found = {f"run{r}": Counter() for r in range(6)}
    for r in mart_rows(snapshots).collect():
        found[r._run][tuple(r[c] for c in NUTRITION.required)] += 1
    return found


def bag(df):
    return Counter(tuple(r[c] for c in NUTRITION.required) for r in df.collect())


def test_any_past_mart_can_be_read_back(spark, snapshots, marts, scratch_dir):
    history = store_history(snapshots, ParquetStore(spark, scratch_dir))
    assert not marts["run3"] and sum(map(len, marts.values())) > 20
    for run, mart in marts.items():
        assert bag(mart_at(history, run)) == mart, run


def test_stretches_are_as_long_as_can_be(snapshots, marts):
    runs, expected = sorted(marts), set()
    for row in set().union(*marts.values()):
        counts = [marts[r][row] for r in runs]
        for i, n in enumerate(counts):
            if n and (i == 0 or counts[i - 1] != n):
                stop = next((j for j in range(i, len(runs)) if counts[j] != n), None)
                expected.add((*row, n, runs[i], None if stop is None else runs[stop]))
    names = [*NUTRITION.required, "copies", "valid_from", "valid_to"]
    found = [tuple(r[c] for c in names) for r in validity_periods(snapshots).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_changes_lead_from_each_mart_to_the_next(snapshots, marts):
    moves = {run: {"insert": Counter(), "delete": Counter()} for run in marts}
    for r in mart_changes(snapshots).collect():
        moves[r.run_id][r.change][tuple(r[c] for c in NUTRITION.required)] += 1
    before = Counter()
    for run, mart in sorted(marts.items()):
        assert not moves[run]["insert"] & moves[run]["delete"] and moves[run]["delete"] <= before
        assert before - moves[run]["delete"] + moves[run]["insert"] == mart
        before = mart


def test_limits_are_exact_and_inclusive():
    assert accepts(80, 72, (100, 95)) and not accepts(79, 79, (100, 95))
    assert accepts(100, 90, (100, 95)) and not accepts(1000, 899, (100, 95))
    assert accepts(3, 1, None) and not accepts(3, 0, None) and not accepts(3, 0, (3, 0))
    assert Fraction(28, 60) < Fraction(31, 60) - Fraction("0.04999") and accepts(60, 28, (60, 31))


def test_held_refreshes_leave_the_mart(spark, scratch_dir):
    good, bad = ["1"] * len(NUTRITION.features), ["n/a"] * len(NUTRITION.features)
    sizes = {"r1": (0, 4), "r2": (20, 0), "r3": (10, 0), "r4": (17, 3), "r5": (16, 0), "r6": (17, 1)}
    rows = [(run, run, str(i), "b", *(good if i < ok else bad)) for run, (ok, not_ok) in sizes.items() for i in range(ok + not_ok)]
    store, table = ParquetStore(spark, scratch_dir), spark.createDataFrame(rows, SCHEMA)
    first = refresh_guarded(table.where("run_id < 'r4'"), store)
    assert [tuple(r) for r in first.orderBy("run_id").collect()] == [
        ("r1", 4, 0, False, None), ("r2", 20, 20, True, "r2"), ("r3", 10, 10, False, "r2")]
    log = refresh_guarded(table, store).orderBy("run_id").collect()  # goes on where the log ends
    assert [(r.published, r.mart_run_id) for r in log[3:]] == [(False, "r2"), (True, "r5"), (False, "r5")]
    assert [r.product_code for r in store.read(MART_TABLE).select("product_code").distinct().collect()] == ["r5"]
    assert refresh_guarded(table, store).count() == 6
