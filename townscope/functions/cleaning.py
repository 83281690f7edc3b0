"""Missing-value and validity expressions shared by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """Null or exactly the empty string (no trimming)."""
    return _col(c).isNull() | (_col(c) == "")


def empty_to_null(c) -> Column:
    return F.when(_col(c) != "", _col(c))


def valid_coordinate(c) -> Column:
    """True for a usable coordinate: not null, not NaN and not zero."""
    return _col(c).isNotNull() & ~F.isnan(_col(c)) & (_col(c) != 0)


def coordinate(c) -> Column:
    """A coordinate as a double; null when missing, unparsable, NaN or zero."""
    v = F.expr(f"try_cast({c} AS DOUBLE)") if isinstance(c, str) else c.try_cast("double")
    return F.when(valid_coordinate(v), v)


def parse_double(c) -> Column:
    """Text to double, null when unparsable (no error under ANSI mode)."""
    return _col(c).try_cast("double")


def normalize_missing(df: DataFrame) -> DataFrame:
    """Empty strings become null in string columns; NaN becomes null in floats.

    White-space-only strings and textual sentinels ('None', 'NULL', '-') are
    left as they are.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            out.append(empty_to_null(f.name).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def drop_blank(df: DataFrame, cols: list[str], reject_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose columns are all non-null and not exactly ''.

    White space is not trimmed, and textual sentinels such as 'None' or 'NULL'
    are kept unless listed in ``reject_tokens``.
    """
    cond = None
    for c in cols:
        ok = ~is_blank(c)
        if reject_tokens:
            ok = ok & ~F.col(c).isin(list(reject_tokens))
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
