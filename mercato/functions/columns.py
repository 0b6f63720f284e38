"""Column expressions used across operators.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker hashed in place of a NULL key part, so that NULL and '' differ.
_NULL_MARK = "__null_key_part__"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_col(v) -> Column:
    """A Column for ``v``: Columns (scalar subqueries included) pass through,
    Python values become literals."""
    return v if isinstance(v, Column) else F.lit(v)


def scalar(df, expr: Column) -> Column:
    """``expr`` aggregated over ``df`` as a scalar subquery.

    The value stays in the plan rather than being fetched to the driver, so
    the query that uses it is one execution and an input it shares with the
    main plan is computed once (exchange reuse).
    """
    return df.agg(expr).scalar()


# Characters removed by :func:`strip_ws`: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# A control character that never occurs in text data; it marks the spaces
# that :func:`title_case` inserts and removes again.
_MARK = "\u0002"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` removes only the space character, and raw city names also end in
    tabs; ``btrim`` with an explicit set stays a plain string scan.
    """
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def title_case(c) -> Column:
    """Strip, lower-case, then upper-case every letter that starts the text or
    follows a character that is neither a letter nor a digit.

    ``initcap`` only capitalises after a space, so 'mogi-guacu' would stay
    'Mogi-guacu'. A marked space is inserted after every other character,
    ``initcap`` capitalises the letters after them, and the marks are removed:
    'Mogi-Guacu', 'Name / Xx'. (For the four Latin digraph letters such as
    'ǆ' this gives the title-case form 'ǅ' rather than 'Ǆ'.)
    """
    lowered = F.lower(strip_ws(c))
    marked = F.regexp_replace(lowered, r"([^\p{L}\p{Nd}])", "$1" + _MARK + " ")
    return F.regexp_replace(F.initcap(marked), _MARK + " ", "")


def padded_zip(c) -> Column:
    """Zip prefix stored as a number (leading zeros lost) back to 5 characters;
    longer ones stay whole."""
    text = col_(c).cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def surrogate_key(*cols) -> Column:
    """Deterministic opaque key: MD5 of the NULL-safe, '-'-joined key parts."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def safe_div(num, den) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num, den, scale: int = 2) -> Column:
    """100 * num / den rounded; NULL on a zero or missing divisor."""
    return F.round(F.lit(100.0) * safe_div(num, den), scale)


def strict_least(a, b) -> Column:
    """least(a, b) that is NULL when either side is NULL (SQL ``least`` skips NULLs)."""
    a, b = col_(a), col_(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def date_key(c) -> Column:
    """yyyymmdd integer of a date."""
    return F.date_format(col_(c), "yyyyMMdd").cast("int")


def year_month(c) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def months_between_calendar(later, earlier) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = col_(later), col_(earlier)
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))


def as_of_col(as_of: dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def ladder(value, steps, else_, null_label=None) -> Column:
    """First-match threshold ladder: ``steps`` is [(min_inclusive, label), ...]."""
    value = col_(value)
    expr = F.when(value.isNull(), F.lit(null_label)) if null_label is not None else None
    for threshold, label in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(else_))


def round_half_up_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Double money to decimal, rounding half away from zero on the shortest
    decimal text of the double (so 1.005 gives 1.01)."""
    return F.round(col_(c).cast("string").cast(f"decimal(38,{scale + 6})"), scale).cast(
        f"decimal({precision},{scale})"
    )


def int_rounded(c) -> Column:
    """Float to int by rounding half away from zero (a plain cast truncates)."""
    return F.round(col_(c).cast("double")).cast("int")


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, from its date
    and clock fields alone.

    Timestamp differences and casts may pass through the session time zone,
    where a midnight that daylight saving skips moves by an hour; the date and
    clock fields of a zone-less timestamp never do.
    """
    c = col_(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def ntz_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (zone-less timestamps), exactly."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(1_000_000.0)


def ts_ntz(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a timestamp without zone; NULL stays NULL."""
    return F.to_timestamp_ntz(col_(c))
