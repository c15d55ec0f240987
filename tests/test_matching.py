"""Product matching and as-of joins against all pairs, on rows made up here."""

import random
from datetime import datetime, timedelta

import pytest

from martkit.operators.asof import join_as_of
from martkit.operators.matching import match_products

SCHEMA = "product_code string, product_name string, brands string, energy double, fat double"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("letters,longest", [("abÉ", 6), ("aB𝒳", 14)])
def test_every_match_is_found(spark, letters, longest):
    rng = random.Random(longest)

    def products(mark):
        seeds = ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(8)]
        for i in range(150):
            name = list(rng.choice(seeds))
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(name))
                name[at:at + rng.randint(0, 1)] = rng.choice(["", letters[0]])
            yield (f"{mark}{i % 140}" if i else None, "".join(name) if i % 50 else None, rng.choice(["x", "X", "y", None]),
                   float(rng.randint(-5, 40)), rng.choice([0.0, 1.5, 3.0, None]))

    rng_left, rng_right = list(products("a")), list(products("b"))
    rng_right += [(f"b{i}", *row[1:]) for i, row in enumerate(rng_left[:60])]
    expected = {(a[0], b[0]) for a in rng_left for b in rng_right if None not in a and None not in b
                and a[2].lower() == b[2].lower() and abs(a[3] - b[3]) <= 10 and abs(a[4] - b[4]) <= 2
                and edits(a[1].lower(), b[1].lower()) <= 2}
    out = match_products(*(spark.createDataFrame(rows, SCHEMA) for rows in (rng_left, rng_right)), {"energy": 10, "fat": 2})
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(expected) > 50 and set(found) == expected


@pytest.mark.parametrize("slice_seconds", [7, 3600, 86_400])
def test_rows_meet_the_newest_event(spark, slice_seconds):
    rng, start = random.Random(slice_seconds), datetime(1969, 12, 31, 22)
    at = lambda: start + timedelta(seconds=rng.randint(0, 40_000), microseconds=rng.choice([0, 1]))
    rows = [(i, at() if i else None) for i in range(300)]
    events = [(when, f"e{i}") for i, when in enumerate({at() for _ in range(40)})]
    out = join_as_of(spark.createDataFrame(rows, "id int, tick timestamp"), "tick",
                     spark.createDataFrame(events, "since timestamp, name string"), "since", slice_seconds).collect()
    newest = lambda t: max((e for e in events if t and e[0] <= t), default=(None, None))
    assert sorted((r.id, r.name) for r in out) == [(i, newest(t)[1]) for i, t in rows]
    none = join_as_of(spark.createDataFrame(rows, "id int, tick timestamp"), "tick",
                      spark.createDataFrame([], "since timestamp, name string"), "since").collect()
    assert len(none) == 300 and all(r.since is None for r in none)
