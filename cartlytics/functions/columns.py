"""Column expressions: type tests, UTC slice keys, safe narrowing and ordered joins.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the timestamp range.
TS_MIN_SECONDS, TS_MAX_SECONDS = -62135596800, 253402300799

HOUR_FORMAT = "yyyy/MM/dd/HH"
DAY_FORMAT = "yyyy/MM/dd"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(name: str, type_col: str | Column = "type") -> Column:
    """Exact, case- and space-sensitive type test; null types never match."""
    return col(type_col) == F.lit(name)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, computed from epoch microseconds.

    A DATE carries no zone, so keys built from it do not depend on the
    session time zone (at planning or at run time)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour of day (0-23) of an instant, as two-digit text."""
    hours = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")


def utc_text(ts: str | Column, fmt: str) -> Column:
    """UTC text of an instant for the slice formats: 'yyyy/MM/dd/HH', 'yyyy/MM/dd', 'yyyy', 'MM', 'dd', 'HH'."""
    if fmt == "HH":
        return utc_hour(ts)
    if fmt == HOUR_FORMAT:
        return F.concat(F.date_format(utc_date(ts), DAY_FORMAT), F.lit("/"), utc_hour(ts))
    if fmt in (DAY_FORMAT, "yyyy", "MM", "dd"):
        return F.date_format(utc_date(ts), fmt)
    raise ValueError(f"unsupported slice format {fmt!r}")


def hour_key(ts: str | Column = "arrival_ts") -> Column:
    """Arrival hour slice key 'yyyy/MM/dd/HH' in UTC."""
    return utc_text(ts, HOUR_FORMAT)


def day_key(ts: str | Column = "arrival_ts") -> Column:
    """Arrival day slice key 'yyyy/MM/dd' in UTC."""
    return utc_text(ts, DAY_FORMAT)


def fits_int(c: str | Column) -> Column:
    return col(c).between(F.lit(INT_MIN), F.lit(INT_MAX))


def as_int(c: str | Column) -> Column:
    """Narrow a long to int; null when it does not fit in 32 bits."""
    return F.when(fits_int(c), col(c).cast("int"))


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; null when null or outside the timestamp range."""
    return F.when(col(c).between(F.lit(TS_MIN_SECONDS), F.lit(TS_MAX_SECONDS)),
                  F.timestamp_seconds(col(c)))


def base10_long(c: str | Column) -> Column:
    """Text read as a base-10 integer (optional sign, ASCII digits, 64 bits), else null."""
    return F.when(col(c).rlike(r"^[+-]?[0-9]+\z"), col(c).try_cast("bigint"))


def order_key(ts: str | Column = "timestamp", seq: str | Column = "seq") -> list[Column]:
    """Sort fields that order a cart's events: timestamp with nulls last, then seq."""
    return [col(ts).isNull().alias("ts_null"), col(ts).alias("ts"), col(seq).alias("seq")]


def join_in_order(value: str | Column, condition: Column, ts: str | Column = "timestamp",
                  seq: str | Column = "seq", sep: str = "-") -> Column:
    """Aggregate: the non-null values of the rows meeting ``condition``, joined by ``sep``
    in (timestamp nulls last, seq, value) order; '' when there is nothing to join."""
    item = F.struct(*order_key(ts, seq), col(value).alias("v"))
    picked = F.collect_list(F.when(condition & col(value).isNotNull(), item))
    return F.coalesce(F.array_join(F.transform(F.array_sort(picked), lambda s: s["v"]), sep),
                      F.lit(""))


def split_ids(c: str | Column, sep: str = "-") -> Column:
    """Split a '-'-joined id list into its non-empty pieces (text)."""
    return F.array_remove(F.split(col(c), sep), "")
