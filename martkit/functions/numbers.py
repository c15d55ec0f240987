"""Number parsing and rounding, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Nothing else is a number.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The special values accepted in any case, with an optional sign.
NAN_WORD = r"^[+-]?nan$"
NEG_INF_WORD = r"^-inf(inity)?$"
POS_INF_WORD = r"^\+?inf(inity)?$"
# White space ignored around a number.
_EDGE_SPACE = r"^\s+|\s+$"
# Characters a decimal numeral (with surrounding white space) is made of.
_NUMERAL_CHARS = "0123456789.+-eE \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(col: Column | str) -> Column:
    """Parse text as a double; anything that is not a number gives NULL.

    Surrounding white space is ignored. A decimal numeral with optional sign,
    fraction and exponent is read; NaN, inf and infinity in any case (with an
    optional sign) give NaN and +/-infinity.

    Spark's cast is more lenient than that ('1d', '1f', hex floats, 'NaN'),
    but every extra form it takes contains a letter other than 'e'. So text
    made only of digits, '.', signs, 'e' and white space goes straight to the
    cast (one pass of `translate`, no regular expression); the cast rejects
    malformed ones such as '12..5' or '1e'. Only the rare remaining text is
    matched against the special words.
    """
    text = _col(col)
    other = F.translate(text, _NUMERAL_CHARS, "")
    word = F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))
    return (
        F.when(other == "", text.try_cast("double"))
        .when(word.rlike(NAN_WORD), F.lit(float("nan")))
        .when(word.rlike(NEG_INF_WORD), F.lit(float("-inf")))
        .when(word.rlike(POS_INF_WORD), F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_decimal_comma(col: Column | str) -> Column:
    """Parse feed text where a comma is always the decimal mark.

    Every ',' becomes '.', then the text is read by `parse_number`: '1,5' is
    1.5, '1,234' is 1.234 and '1,234.5' is NULL.
    """
    return parse_number(F.translate(_col(col), ",", "."))


def is_decimal_numeral(col: Column | str) -> Column:
    """True when text (white space around it ignored) is a plain decimal numeral."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "").rlike(DECIMAL_NUMERAL)


# Veltkamp split constant 2**27 + 1, used to multiply a double exactly.
_SPLIT = 134217729.0
# At or beyond 2**52 every double is a whole number.
_WHOLE = 4503599627370496.0


def round_half_away(col: Column | str, places: int = 0) -> Column:
    """Round a double to `places` decimals, halves away from zero, judged on
    the double's exact binary value. NULL, NaN and infinities pass through.

    Spark's `round` works on the double's shortest decimal text. At 0 places
    that is exact: a half n + 0.5 is itself a double, so the text lies on the
    same side of it as the value. At 1 or more places the midpoints are not
    doubles (0.12345 is really 0.1234500000000000041...), so the midpoint
    test is done exactly: |x| * 2 * 10**places is split into a rounded
    product and its exact error term (Dekker's two-product) and the sign of
    (product - midpoint) + error decides. That form references its input
    several times, so pass a column reference rather than a large expression.
    """
    x = _col(col).cast("double")
    if places == 0:
        return F.round(x, 0)
    a = F.abs(x)
    scale = float(10**places)
    two_scale = F.lit(2.0 * scale)
    whole = F.floor(a * F.lit(scale)).cast("double")
    product = a * two_scale
    gamma = a * F.lit(_SPLIT)
    a_hi = gamma - (gamma - a)
    error = (a_hi * two_scale - product) + (a - a_hi) * two_scale
    diff = (product - (F.lit(2.0) * whole + F.lit(1.0))) + error
    magnitude = (whole + F.when(diff >= 0, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    passthrough = x.isNull() | F.isnan(x) | (a >= F.lit(_WHOLE / 10**places))
    return F.when(passthrough, x).otherwise(F.signum(x) * magnitude)
