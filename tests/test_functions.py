import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.functions import (
    cpu_millicores,
    memory_mib,
    new_run,
    parse_decimal_comma,
    round_half_away,
    trim_text,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_parse_decimal_comma_cases(spark):
    got = one_col(spark, ["1,5", " 1.5 ", "1e3", "1,234", "-1", "+3", ".5", "1."], parse_decimal_comma)
    assert got == [1.5, 1.5, 1000.0, 1.234, -1.0, 3.0, 0.5, 1.0]


def test_parse_decimal_comma_rejects(spark):
    bad = ["", "<0.5", "1,234.5", "12 g", "12..5", "n/a", "∞", "traces", "0x10", "1d", None]
    assert one_col(spark, bad, parse_decimal_comma) == [None] * len(bad)


def test_parse_decimal_comma_specials(spark):
    got = one_col(spark, ["NaN", "nan", "-NaN", "inf", "-Infinity", "+INF"], parse_decimal_comma)
    assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[2])
    assert got[3:] == [math.inf, -math.inf, math.inf]


def test_trim_removes_only_spaces(spark):
    values = ["  a b  ", "\ta\t", " a ", "   ", None, "x"]
    assert one_col(spark, values, trim_text) == ["a b", "\ta\t", " a ", "", None, "x"]


def test_trim_is_idempotent(spark):
    values = [" a ", "  ", "b  ", "  c"]
    once = one_col(spark, values, trim_text)
    assert one_col(spark, once, trim_text) == once


def test_cpu_millicores_cases(spark):
    values = ["825m", "1.5", "", None, "1", "0", "0.5", "abc", "1.2.3", "m"]
    assert one_col(spark, values, cpu_millicores) == [825, 1500, 1000, 1000, 1000, 0, 500,
                                                      None, None, None]


def test_memory_mib_cases(spark):
    values = ["2048Ki", "512Mi", "1Gi", "1048576", "", None, "1.5Gi", "500M", "1gi", "0", "1Ti"]
    assert one_col(spark, values, memory_mib) == [2, 512, 1024, 1, 1024, 1024, 1536, None,
                                                  None, 0, 1048576]


def exact_round(x: float, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))


def test_round_half_away_ties(spark):
    # 0.03125 is an exact tie; 0.12345 and 2.675 only look like ties.
    values = [0.03125, -0.03125, 0.12345, 2.675, -2.5, 2.5, 0.5, 1e300, None]
    got4 = one_col(spark, values, lambda c: round_half_away(c, 4), "double")
    assert got4[:4] == [0.0313, -0.0313, 0.1235, 2.675]
    got2 = one_col(spark, values, lambda c: round_half_away(c, 2), "double")
    assert got2[3] == 2.67
    got0 = one_col(spark, values, lambda c: round_half_away(c, 0), "double")
    assert got0[4:8] == [-3.0, 3.0, 1.0, 1e300] and got0[8] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda i: i / 100000.0),
), min_size=1, max_size=40))
def test_round_half_away_matches_decimal(spark, xs):
    for places in (0, 2, 3, 4):
        got = one_col(spark, xs, lambda c: round_half_away(c, places), "double")
        assert got == [exact_round(x, places) for x in xs]


def test_run_stamp_format():
    run = new_run()
    assert re.fullmatch(r"\d{8}T\d{6}Z-[0-9a-f]{8}", run.run_id)
    assert run.at.tzinfo is not None
    assert new_run("given").run_id == "given"
