"""Mart rules on generated rows, against a plain Python statement of them."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.contract import NUTRITION
from martkit.operators import audit
from martkit.plans import mart

FEATURES = NUTRITION.feature_names
SCHEMA = "product_code string, product_name string, brands string, " + ", ".join(
    f"{f} double" for f in FEATURES)

values = st.one_of(
    st.none(),
    st.sampled_from([0.0, 20.0, 100.0, 1000.0, -0.0, -1.0, 1000.5, 20.000001,
                     math.nan, math.inf, -math.inf]),
    st.floats(min_value=-10, max_value=1200, allow_nan=False),
)
texts = st.one_of(st.none(), st.sampled_from(["", "  ", " a ", "\tb", "c ", "Valbrise"]))
rows = st.lists(st.tuples(texts, texts, texts, *[values] * 6), min_size=0, max_size=30)


def python_reason(row):
    feats = row[3:]
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in feats):
        return "incomplete"
    for f, v in zip(NUTRITION.features, feats):
        if not (f.low <= v <= f.high):
            return f"out_of_range:{f.name}"
    return "kept"


@settings(max_examples=20, deadline=None)
@given(rows)
def test_mart_plus_rejected_is_source(spark, data):
    src = spark.createDataFrame(data, SCHEMA)
    kept = mart.build_mart(src, NUTRITION, "typed_products").collect()
    rejected = audit.rejected_rows(src, NUTRITION).collect()
    assert len(kept) + len(rejected) == len(data)
    want_kept = [r for r in data if python_reason(r) == "kept"]
    assert sorted(r.product_code or "" for r in kept) == sorted(
        (r[0].strip(" ") if r[0] is not None else "") for r in want_kept)
    assert sorted(r.reason for r in rejected) == sorted(
        python_reason(r) for r in data if python_reason(r) != "kept")
    again = mart.build_mart(
        spark.createDataFrame([tuple(r)[:9] for r in kept], SCHEMA), NUTRITION, "again").count()
    assert again == len(kept)
