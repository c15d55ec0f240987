"""Row validity rules of a mart refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.contract import Contract

KEPT = "kept"
INCOMPLETE = "incomplete"
OUT_OF_RANGE = "out_of_range:"


def _and(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def number(feature: str) -> Column:
    """A feature as a double; text that is not a number is NULL."""
    return F.col(f"`{feature}`").try_cast("double")


def complete(contract: Contract) -> Column:
    """True when every feature is neither NULL nor NaN (never NULL itself)."""
    return _and([number(f).isNotNull() & ~F.isnan(number(f)) for f in contract.feature_names])


def in_range(contract: Contract) -> Column:
    """True when every feature lies inside its closed range; NULL, NaN and
    infinities are never inside (never NULL itself)."""
    return _and(
        [
            F.coalesce(number(f.name).between(f.low, f.high), F.lit(False))
            for f in contract.features
        ]
    )


def valid(contract: Contract) -> Column:
    """The mart rule: complete and in range. With finite bounds the range
    test alone already implies completeness."""
    return complete(contract) & in_range(contract)


def keep_valid(contract: Contract) -> Column:
    """The mart rule as a filter predicate that reaches the Parquet scan:
    plain bound comparisons. NULL compares to NULL and NaN (greater than any
    double in Spark) fails the upper bound, so with finite bounds this keeps
    exactly the rows `valid` accepts."""
    return _and([(F.col(f.name) >= F.lit(f.low)) & (F.col(f.name) <= F.lit(f.high))
                 for f in contract.features])


def drop_incomplete(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows where any feature is NULL or NaN; text plays no part."""
    return df.na.drop(how="any", subset=contract.feature_names)


def filter_ranges(df: DataFrame, contract: Contract) -> DataFrame:
    """Keep rows whose every feature is inside its closed range."""
    return df.where(_and([F.col(f.name).between(f.low, f.high) for f in contract.features]))


def drop_reason(contract: Contract) -> Column:
    """The first rule a row fails: 'incomplete', then 'out_of_range:<feature>'
    in contract order, else 'kept'."""
    expr = F.when(~complete(contract), F.lit(INCOMPLETE))
    for f in contract.features:
        inside = F.coalesce(number(f.name).between(f.low, f.high), F.lit(False))
        expr = expr.when(~inside, F.lit(OUT_OF_RANGE + f.name))
    return expr.otherwise(F.lit(KEPT))
