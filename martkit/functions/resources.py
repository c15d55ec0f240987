"""Kubernetes resource-request text to numbers.

Pod specs write CPU as cores ('1.5') or millicores ('825m') and memory with
binary suffixes ('512Mi', '1Gi') or as bare bytes. These expressions turn them
into whole millicores and whole MiB, JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Binary memory suffixes and their factor to MiB; a bare number is bytes.
MEMORY_SUFFIX_TO_MIB = {
    "Ki": 1.0 / 1024.0,
    "Mi": 1.0,
    "Gi": 1024.0,
    "Ti": 1048576.0,
}
BYTES_PER_MIB = 1048576.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_decimal(text: Column) -> Column:
    """True for digits with at most one '.', and at least one digit.

    String built-ins instead of a regular expression: these conversions run
    once per reading, and `translate` is a single pass over a short string.
    """
    rest = F.translate(text, "0123456789", "")
    return (F.length(text) > F.length(rest)) & ((rest == "") | (rest == "."))


def cpu_millicores(col: Column | str, default: int = 1000) -> Column:
    """'825m' is 825, '1.5' is 1500, '' or NULL is `default`; other text is
    NULL. Rounded to a whole number, halves away from zero."""
    text = _col(col)
    milli = F.endswith(text, F.lit("m"))
    body = text.substr(F.lit(1), F.length(text) - 1)
    value = (
        F.when(text.isNull() | (text == ""), F.lit(float(default)))
        .when(milli & _plain_decimal(body), F.round(body.cast("double"), 0))
        .when(~milli & _plain_decimal(text), F.round(text.cast("double") * F.lit(1000.0), 0))
    )
    return value.cast("bigint")


def memory_mib(col: Column | str, default: int = 1024) -> Column:
    """'2048Ki' is 2, '512Mi' 512, '1Gi' 1024, bare bytes / 1048576; '' or
    NULL is `default`; an unknown suffix such as the decimal 'M' is NULL.
    Suffixes are case-sensitive. Rounded whole, halves away from zero."""
    text = _col(col)
    suffix = F.substring(text, -2, 2)
    has_suffix = suffix.isin(*MEMORY_SUFFIX_TO_MIB)
    body = F.when(has_suffix, text.substr(F.lit(1), F.length(text) - 2)).otherwise(text)
    number = body.cast("double")
    factor = F.when(~has_suffix, F.lit(1.0 / BYTES_PER_MIB))
    for name, f in MEMORY_SUFFIX_TO_MIB.items():
        factor = factor.when(suffix == name, F.lit(f))
    value = F.when(text.isNull() | (text == ""), F.lit(float(default))).when(
        _plain_decimal(body), F.round(number * factor, 0)
    )
    return value.cast("bigint")
