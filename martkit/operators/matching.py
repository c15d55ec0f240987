"""Finds the same product in two lists that share no key.

Products match if their brands are equal, their names are at most two edits
apart and their features differ little. A name with at most two edits keeps at
least one of three thirds of the other name, moved by two places at most; and
features that differ by no more than their tolerance lie in the same range of
that width or in neighbouring ones. Those pieces are the join key, so only
products that may match meet, and every pair that does is found.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _thirds(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the three pieces of a name."""
    cuts = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
    return [(a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def _own_pieces(name: Column) -> Column:
    """The pieces of a name, with its length and their number."""
    size = F.length(name)
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("piece"), F.substring(name, at, length).alias("letters"))
                     for i, (at, length) in enumerate(_thirds(size))])


def _pieces_to_meet(name: Column) -> Column:
    """Every piece of `name` that a name at most `EDITS` edits away may have.

    Piece `i` can have moved by `i` places at most, as each piece before it
    was edited, and by what the pieces after it leave, seen from the end.
    """
    found = []
    for longer in range(-EDITS, EDITS + 1):
        size = F.length(name) - longer
        for i, (at, length) in enumerate(_thirds(size)):
            for move in range(-i, i + 1):
                if abs(move - longer) <= EDITS - i:
                    fits = (size >= 0) & (at + move >= 1) & (at + move + length - 1 <= F.length(name))
                    found.append(F.when(fits, F.struct(size.alias("size"), F.lit(i).alias("piece"),
                                                       F.substring(name, at + move, length).alias("letters"))))
    return F.array_distinct(F.filter(F.array(*found), lambda p: p.isNotNull()))


def match_products(left: DataFrame, right: DataFrame, tolerances: Mapping[str, float], code: str = "product_code",
                   name: str = "product_name", brand: str = "brands") -> DataFrame:
    """Distinct pairs `(code, list_code)` of the rows of `left` and `right` that match.

    Names and brands are compared in lower case. `tolerances` gives each
    feature's greatest difference; the first one also narrows the join. Rows
    with a null code, name, brand or feature match nothing.
    """
    narrow = next(iter(tolerances))
    columns = [F.col(code).alias("code"), F.lower(name).alias("name"), F.lower(brand).alias("brand"),
               *[F.col(f).cast("double").alias(f) for f in tolerances]]
    whole = F.lit(True)
    for c in ["code", "name", "brand", *tolerances]:
        whole = whole & F.col(c).isNotNull()
    rows = [df.select(*columns).where(whole).distinct() for df in (left, right)]
    near = F.floor(F.col(narrow) / max(tolerances[narrow], 1e-9)).cast("bigint")
    mine = rows[0].select(F.struct("*").alias("mine"), F.col("brand").alias("key_brand"), near.alias("near"),
                          F.explode(_pieces_to_meet(F.col("name"))).alias("meets"))
    theirs = rows[1].select(F.struct("*").alias("theirs"), "brand", F.explode(F.array(near - 1, near, near + 1)).alias("range"),
                            _own_pieces(F.col("name")).alias("own")).withColumn("own", F.explode("own"))
    close = F.levenshtein(F.col("mine.name"), F.col("theirs.name"), EDITS) >= 0
    for feature, most in tolerances.items():
        close = close & (F.abs(F.col(f"mine.{feature}") - F.col(f"theirs.{feature}")) <= most)
    met = (F.col("key_brand") == F.col("brand")) & (F.col("near") == F.col("range")) & (F.col("meets") == F.col("own"))
    return mine.join(theirs, met & close).select(
        F.col("mine.code").alias(code), F.col("theirs.code").alias("list_code")).distinct()
