"""Column expressions for the raw registry text.

Every registry column arrives as nullable text. These helpers turn that text
into typed or normalised values with built-in Spark expressions only, so they
stay inside whole-stage code generation and behave the same with ANSI mode on
or off (no plain ``cast`` that could raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the packed activity lists.
LIST_SEPARATOR = "~@~"

# Placeholder written for a missing address value.
SENTINEL = "SEM INFORMACAO"

# Labels of a decoded 1 / 0 flag.
YES = "SIM"
NO = "NÃO"

# Optional spaces, optional sign, digits, optional '.' and digits, optional spaces.
_DECIMAL_TEXT = r"^ *([+-]?\d+)(\.\d+)? *\z"
# Optional spaces, optional sign, '.', digits: a bare fraction such as '.5'.
_BARE_FRACTION = r"^ *[+-]?\.\d+ *\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """The value, with the empty string read as NULL."""
    return F.nullif(_col(c), F.lit(""))


def lenient_int(c: str | Column) -> Column:
    """Read text as a 64-bit integer the lenient way.

    Zero-padded and fractional forms parse to their integer part, truncated
    toward zero ('05' -> 5, '3.7' -> 3, '-3.7' -> -3); a bare fraction such
    as '.5' is 0; NULL, empty text, junk ('1,5', '1e3', 'n/d') and values
    outside the 64-bit range are NULL.
    """
    text = _col(c)
    # The integer part is never empty when the whole pattern matches.
    whole = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return (
        F.when(whole != "", whole.try_cast("bigint"))
        .when(text.rlike(_BARE_FRACTION), F.lit(0).cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def count_or_zero(c: str | Column) -> Column:
    """A count column: missing becomes 0 before the lenient read, so junk stays NULL."""
    return lenient_int(F.coalesce(empty_as_null(c), F.lit("0")))


def decode_flag(c: str | Column, yes: str = YES, no: str = NO) -> Column:
    """1 -> yes, 0 -> no (after a lenient integer read), anything else -> NULL."""
    labels = F.create_map(F.lit(1).cast("bigint"), F.lit(yes), F.lit(0).cast("bigint"), F.lit(no))
    return F.try_element_at(labels, lenient_int(c))


def fill_missing(c: str | Column, default: str = SENTINEL) -> Column:
    """NULL or empty text becomes the sentinel; any other value is kept as is."""
    return F.coalesce(empty_as_null(c), F.lit(default))


def first_item(c: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """The text before the first separator (the whole value without one).

    An empty first item is NULL; nothing is trimmed.
    """
    return F.nullif(F.split_part(_col(c), F.lit(sep), F.lit(1)), F.lit(""))


def code_prefix(c: str | Column, n: int = 2) -> Column:
    """The first ``n`` characters of a hierarchical code (characters, not bytes)."""
    return F.substring(_col(c), 1, n)


def division_of(code: str | Column, n: int = 2) -> Column:
    """The code's first ``n`` characters read as an integer; NULL unless they are ``n`` ASCII digits."""
    prefix = code_prefix(code, n)
    return F.when(prefix.rlike(rf"^[0-9]{{{n}}}\z"), prefix.try_cast("bigint"))


def row_total(*cols: str | Column) -> Column:
    """Sum within a row: NULL when any part is NULL or the sum leaves the 64-bit range."""
    parts = [_col(c).cast("bigint") for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = F.try_add(total, p)
    return total
