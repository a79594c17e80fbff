"""Compact and normalized encodings of single columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 12
HALF_LIMIT = 16 ** HEX_DIGITS  # a half must be below 16^12 to print as 12 hex digits


def sentinel_to_null(c: Column, sentinel: int = -1) -> Column:
    """The sentinel (-1 for quoteLength) becomes null."""
    return F.nullif(c, F.lit(sentinel))


def null_to_sentinel(c: Column, sentinel: int = -1) -> Column:
    """Null becomes the sentinel."""
    return F.coalesce(c, F.lit(sentinel))


def flag_to_boolean(c: Column, truth: str = "true") -> Column:
    """True only for the exact text 'true'; 'True', 'false' and null all give false."""
    return F.coalesce(c == F.lit(truth), F.lit(False))


def split_to_int_array(c: Column) -> Column:
    """Comma-separated counters as an array of integers; a place that is not a number is null."""
    return F.transform(F.split(c, ","), lambda x: x.try_cast("int"))


def counters_struct(c: Column, width: int = 4) -> Column:
    """Counters text as struct<field_0..field_{width-1}>; missing places null, null text a null struct."""
    arr = split_to_int_array(c)
    fields = [F.get(arr, i).alias(f"field_{i}") for i in range(width)]
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def counters_columns(c: Column, names: list[str]) -> list[Column]:
    """Counters text split into one integer column per name; a missing place or null text gives null."""
    arr = split_to_int_array(c)
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def join_counters(s: Column, width: int = 4) -> Column:
    """A counters struct back to comma-joined text, stopping before the first null field."""
    fields = [s[f"field_{i}"].cast("string") for i in range(width)]
    out = F.lit(None).cast("string")
    for n in range(1, width + 1):
        cond = F.lit(True)
        for i in range(n):
            cond = cond & fields[i].isNotNull()
        out = F.when(cond, F.concat_ws(",", *fields[:n])).otherwise(out)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(out)


def pack_hex_id(c: Column) -> Column:
    """A 24-hex-digit id as struct<high, low>, each half read base 16 into a long.

    An id not made of exactly 24 hex digits fails the job: conv() would
    silently read '12zz' as 18, so the text is checked first.
    """
    ok = c.rlike(r"^[0-9a-fA-F]{24}$")
    checked = F.when(c.isNull() | ok, c).otherwise(
        F.raise_error(F.concat(F.lit("not a 24-digit hex id: "), c))
    )
    high = F.conv(F.substring(checked, 1, HEX_DIGITS), 16, 10).cast("bigint")
    low = F.conv(F.substring(checked, HEX_DIGITS + 1, HEX_DIGITS), 16, 10).cast("bigint")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(high.alias("high"), low.alias("low")))


def half_valid(h: Column) -> Column:
    return h.isNotNull() & (h >= 0) & (h < F.lit(HALF_LIMIT))


def half_hex(h: Column) -> Column:
    """A valid half as exactly 12 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(h)), HEX_DIGITS, "0")


def packed_id_status(s: Column) -> Column:
    """'ok', 'null' (struct or a half missing) or 'out_of_range' for a packed id."""
    high, low = s["high"], s["low"]
    return (
        F.when(s.isNull() | high.isNull() | low.isNull(), F.lit("null"))
        .when(half_valid(high) & half_valid(low), F.lit("ok"))
        .otherwise(F.lit("out_of_range"))
    )


def unpack_hex_id(s: Column) -> Column:
    """A packed id back to its 24 hex digits; null unless both halves are valid."""
    high, low = s["high"], s["low"]
    return F.when(
        s.isNotNull() & half_valid(high) & half_valid(low),
        F.concat(half_hex(high), half_hex(low)),
    )
