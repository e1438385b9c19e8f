"""Text, number and JSON column expressions used by reports and producers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_username(full_name, suffix) -> Column:
    """ASCII letters of a full name, lower-cased, followed by a 3-character suffix
    ('Dr. Zoë O'Neil' with suffix 7 gives 'drzooneil007')."""
    letters = F.lower(F.regexp_replace(_col(full_name), "[^A-Za-z]", ""))
    return F.concat(letters, F.lpad(_col(suffix).cast("string"), 3, "0"))


def rate(numerator, reach, scale: int = 4) -> Column:
    """numerator / reach * 100 rounded half up; NULL for a zero or NULL reach.

    Worked out in whole numbers, so that exact halves always round up."""
    n, r = _col(numerator).cast("long"), _col(reach).cast("long")
    twice = n * (200 * 10**scale) + r
    return F.when(r > 0, (twice - twice % (r * 2)) / (r * 2) / float(10**scale))


def percent_text(value) -> Column:
    """A rate as text with two decimals and a percent sign ('33.33%'); NULL stays NULL.

    Goes through DECIMAL(38, 4) so rounding is half up on the stored four-decimal
    value rather than on its binary double form."""
    v = _col(value)
    two = F.round(v.cast("decimal(38,4)"), 2).cast("decimal(38,2)")
    return F.when(v.isNotNull(), F.concat(two.cast("string"), F.lit("%")))


def to_double(text) -> Column:
    """Coordinate text as a double: blanks around it allowed, NULL when empty or not
    a number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.cast("double"))


def joined_lines(*parts) -> Column:
    """Parts joined by newlines, a NULL part written as empty text (unlike
    concat_ws, which would skip it)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("\n"))
        cols.append(F.coalesce(_col(p), F.lit("")))
    return F.concat(*cols)
