"""Compact, normalized and storage encodings of whole tables.

Every transform here is a single shuffle-free projection; packing ids and
counters narrows the columns a later job has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typestats.functions.encoding import (
    counters_columns,
    counters_struct,
    flag_to_boolean,
    join_counters,
    null_to_sentinel,
    pack_hex_id,
    packed_id_status,
    unpack_hex_id,
)
from typestats.functions.timefn import epoch_ms_to_timestamp, timestamp_to_epoch_ms
from typestats.schema import COUNTER_NAMES, HISTORY_COLUMNS, KEY, STORAGE_COLUMNS, TIME, USER


def to_compact(df: DataFrame, keep_text_id: str | None = None) -> DataFrame:
    """Analysis-shape rows with the id packed into (high, low), counters as a struct and time as a timestamp."""
    out = df
    if keep_text_id:
        out = out.withColumn(keep_text_id, F.col(KEY))
    return out.withColumns(
        {
            KEY: pack_hex_id(F.col(KEY)),
            "charStats": counters_struct(F.col("charStats")),
            TIME: epoch_ms_to_timestamp(F.col(TIME)),
        }
    )


def restore_packed_ids(packed: DataFrame) -> DataFrame:
    """Each packed row's restored 24-digit id with a status of 'ok', 'null' or 'out_of_range'."""
    s = F.col(KEY)
    status = packed_id_status(s)
    return packed.select(
        USER,
        "index",
        s["high"].alias("high"),
        s["low"].alias("low"),
        F.when(status == "ok", unpack_hex_id(s)).alias("restored"),
        status.alias("status"),
    )


def packed_to_storage(packed: DataFrame) -> DataFrame:
    """A packed table back in storage shape: text id, joined counters, epoch ms; index dropped."""
    cols = []
    for c in STORAGE_COLUMNS:
        if c == KEY:
            cols.append(unpack_hex_id(F.col(KEY)).alias(KEY))
        elif c == "charStats":
            cols.append(join_counters(F.col("charStats")).alias("charStats"))
        elif c == TIME:
            cols.append(timestamp_to_epoch_ms(F.col(TIME)).alias(TIME))
        else:
            cols.append(F.col(c))
    return packed.select(*cols, F.col(USER))


def flagged_personal_bests(packed: DataFrame) -> DataFrame:
    """Rows flagged exactly 'true' as a personal best, with their restored id."""
    return packed.where(F.col("isPb") == "true").select(
        USER, "index", unpack_hex_id(F.col(KEY)).alias("reconstructed"),
        "wpm", "acc", "mode", "mode2", "language", TIME,
    )


def to_normalized(df: DataFrame) -> DataFrame:
    """Boolean flag, -1 for a null quoteLength and charStats split into four trailing integer columns."""
    cols = []
    for c in HISTORY_COLUMNS:
        if c == "charStats":
            continue
        if c == "isPb":
            cols.append(flag_to_boolean(F.col(c)).alias(c))
        elif c == "quoteLength":
            cols.append(null_to_sentinel(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, *counters_columns(F.col("charStats"), COUNTER_NAMES))
