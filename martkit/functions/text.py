"""Text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, nothing else.

    Tabs, no-break spaces and inner spaces stay; an all-space value becomes
    '' and NULL stays NULL. Spark's `trim` removes exactly the space
    character, which is the rule the feed loader has always applied.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)
