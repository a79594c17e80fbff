"""Export files: pipe-delimited text with a header line, read by header names.

An export file arrives as numbered text lines ``(path, line_no, line)``; line 0
is the header.  Parsing is a DataFrame plan: the header of each file is joined
to that file's data lines on ``path``, and every storage column is bound by its
position in that header, so files with a different column order read correctly.

The header side holds one row per file: the path, the user and 25 integers.
Its size is measured before the join (a count and the summed path bytes,
which read only the ``path`` and ``line_no`` columns).  When the measured
bound is below HEADER_BROADCAST_LIMIT the headers are broadcast and the lines
are parsed where they are read, with no shuffle; beyond it the join shuffles
both sides on ``path``, and adaptive execution splits a skewed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typestats.schema import STORAGE_COLUMNS, STORAGE_TYPES, USER
from typestats.functions.text import file_sequence_number, file_sequence_order

# Text that parses as each typed storage type.  An empty field is null and always valid.
FIELD_PATTERNS = {
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "bigint": r"[+-]?[0-9]+",
    "boolean": r"(?i:true|false)",
}
DOUBLE_PATTERN, BIGINT_PATTERN, BOOLEAN_PATTERN = (rf"^(?:{p})$" for p in FIELD_PATTERNS.values())

# The header side is broadcast only when its measured size is below this.
HEADER_BROADCAST_LIMIT = 32 * 1024 * 1024
# Bytes one header row takes in a broadcast hash relation, besides its path:
# 27 eight-byte slots, the null bits and the hash map entry.
HEADER_ROW_BYTES = 256


def _strip_cr(c: Column) -> Column:
    # one trailing carriage return is not part of the line
    return F.when(F.endswith(c, F.lit("\r")), F.left(c, F.length(c) - 1)).otherwise(c)


def _typed(fields: list[Column], kind: str) -> Column:
    """The fields of one type as an array of values, null where a field is empty or does not parse.

    All fields are checked by one expression over their joined text and cast as
    one array, so the generated code does not grow with the number of columns.
    The pattern comes first because the cast alone would also take spellings
    such as ' 5', 'NaN', '1.5d' or 'yes'.
    """
    joined = F.array_join(F.array(*fields), "|", "")
    checked = F.regexp_replace(joined, rf"(?<![^|])(?!(?:{FIELD_PATTERNS[kind]})(?![^|]))[^|]+", "?")
    return F.split(checked, r"\|", -1).try_cast(f"array<{kind}>")


def _file_headers(text: DataFrame, files: DataFrame | None) -> DataFrame:
    """One row per file: its user, header size and the header position of every storage column.

    Positions are resolved once per file here, not once per line.
    """
    header = F.split(F.col("_text"), r"\|", -1)
    headers = text.where(F.col("line_no") == 0).select("path", header.alias("_header"))
    if files is not None:
        headers = headers.join(files.select("path", USER), "path", "left")
    else:
        headers = headers.withColumn(USER, F.lit(None).cast("bigint"))
    return headers.select(
        "path", USER, F.size("_header").alias("_width"),
        *[F.array_position(F.col("_header"), F.lit(c)).cast("int").alias(f"_p{i}") for i, c in enumerate(STORAGE_COLUMNS)],
    )


def header_bytes(headers: DataFrame) -> int:
    """An upper bound of the header table's size in a broadcast relation.

    Counting rows and path bytes prunes every other column, so this reads
    only ``path`` and ``line_no`` of the lines (and the manifest).
    """
    row = headers.agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0)).alias("b")
    ).collect()[0]
    return int(row["n"]) * HEADER_ROW_BYTES + int(row["b"])


def _join_headers(data: DataFrame, headers: DataFrame, broadcast_limit: int) -> DataFrame:
    """Data lines with their file's header row, broadcasting the headers when measured small.

    Lines of a file without a header line stay, with nulls for the header.
    """
    if header_bytes(headers) <= broadcast_limit:
        return data.join(F.broadcast(headers), "path", "left")
    return data.join(headers, "path", "left")


def _data_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all lines with the carriage return dropped, non-empty data lines split into fields)."""
    text = lines.select("path", "line_no", "line", _strip_cr(F.col("line")).alias("_text"))
    data = text.where((F.col("line_no") > 0) & (F.col("_text") != "")).select(
        "path", "line_no", "line", F.split(F.col("_text"), r"\|", -1).alias("_fields")
    )
    return text, data


def parse_export_lines(
    lines: DataFrame, files: DataFrame | None = None, broadcast_limit: int = HEADER_BROADCAST_LIMIT
) -> DataFrame:
    """Every non-empty data line of every file, typed and checked.

    Returns ``path, line_no, user_id, line`` (the stored line), the 24 storage
    columns bound by header name, and ``reason`` / ``column``: null for a valid
    line, else 'field_count' (column null) or 'bad_value' with the first header
    column, in header order, whose field does not parse.

    Every line of a file without a header line counts as 'field_count'.

    The fields are put in storage order as one array, then checked and cast
    type by type, which keeps the stage within the size that compiles.
    """
    text, data = _data_lines(lines)
    joined = _join_headers(data, _file_headers(text, files), broadcast_limit)
    places = [F.col(f"_p{i}") for i in range(len(STORAGE_COLUMNS))]
    fields = [F.get(F.col("_fields"), p - 1) for p in places]
    line = ["path", "line_no", USER, "line"]
    ordered = joined.select(
        *line,
        F.coalesce(F.size("_fields") == F.col("_width"), F.lit(False)).alias("_complete"),
        F.array(*places).alias("_places"),
        F.array(*fields).alias("_ordered"),
    )
    of_kind = {k: [i for i, c in enumerate(STORAGE_COLUMNS) if STORAGE_TYPES[c] == k] for k in FIELD_PATTERNS}
    typed = ordered.select(
        "*", *[_typed([F.get("_ordered", F.lit(i)) for i in at], k).alias(f"_{k}") for k, at in of_kind.items()]
    )
    values, bad = {}, []
    for i, c in enumerate(STORAGE_COLUMNS):
        raw, kind = F.get("_ordered", F.lit(i)), STORAGE_TYPES[c]
        if kind == "string":
            values[c] = F.nullif(raw, F.lit(""))
        else:
            values[c] = F.get(f"_{kind}", F.lit(of_kind[kind].index(i)))
            bad.append(F.when((raw != "") & values[c].isNull(), F.get("_places", F.lit(i))))
    found = typed.select(
        *line, "_complete", "_places", *[v.alias(c) for c, v in values.items()], F.array_min(F.array(*bad)).alias("_bad")
    )
    reason = F.when(~F.col("_complete"), F.lit("field_count")).when(F.col("_bad").isNotNull(), F.lit("bad_value"))
    # the header name at the first bad position is the storage column found there
    names = F.array(*[F.lit(c) for c in STORAGE_COLUMNS])
    column = F.get(names, F.array_position("_places", F.col("_bad")).cast("int") - 1)
    parsed = found.select(
        "path",
        "line_no",
        F.col(USER).cast("bigint").alias(USER),
        "line",
        *STORAGE_COLUMNS,
        reason.alias("reason"),
        F.when(F.col("_complete"), column).alias("column"),
    )
    # A one-row generator keeps Catalyst from pushing a later filter on these
    # columns (valid lines, quarantined lines) back into the parse, where every
    # field check would be evaluated a second time inside the filter.
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))


def without_read_text(parsed: DataFrame) -> DataFrame:
    """The parse to be saved for both the rows and the quarantine, which alone needs the text of its lines."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def valid_export_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the valid data lines: path, line_no, user_id and the 24 storage columns."""
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", USER, *STORAGE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be read: path, line_no, reason, column and the stored line."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "column", "line")


def read_exports_validated(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    return valid_export_rows(parse_export_lines(lines, files))


def export_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file with its user, the sequence number in its name and its size in bytes.

    The size counts each stored line as UTF-8 plus one newline byte; a partial
    aggregate per path keeps the work distributed.
    """
    sizes = lines.groupBy("path").agg(
        F.sum(F.octet_length(F.col("line")) + F.lit(1)).cast("bigint").alias("size_bytes")
    )
    return files.select("path", USER).join(sizes, "path", "left").select(
        "path",
        USER,
        file_sequence_number(F.col("path")).alias("seq"),
        F.coalesce(F.col("size_bytes"), F.lit(0).cast("bigint")).alias("size_bytes"),
    )


def latest_export(files: DataFrame) -> DataFrame:
    """Per user, the file with the greatest sequence number; ties go to the greater path.

    A single partial-then-final max over (number, path): no sort and no window.
    """
    best = F.max(F.struct(file_sequence_order(F.col("path")).alias("number"), F.col("path").alias("path")))["path"]
    return files.groupBy(USER).agg(best.alias("path")).select(USER, "path", file_sequence_number(F.col("path")).alias("seq"))


def latest_export_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each user's latest file (a semi join on path) and the latest-file table."""
    latest = latest_export(files)
    picked = lines.join(latest.select("path"), "path", "left_semi")
    return picked, latest


def infer_export_types(parsed_raw: DataFrame, fixed: dict[str, str]) -> dict[str, str]:
    """Column types inferred from the bound text fields, except the fixed ones.

    One aggregate pass counts, per column, the non-empty fields that are not
    integers, not decimals and not booleans; only those 3 x 24 counts reach
    the driver.
    """
    aggs = []
    for c in STORAGE_COLUMNS:
        v = F.col(c)
        present = v.isNotNull()
        aggs += [
            F.count_if(present & ~v.rlike(BIGINT_PATTERN)).alias(f"{c}__nonint"),
            F.count_if(present & ~v.rlike(DOUBLE_PATTERN)).alias(f"{c}__nondouble"),
            F.count_if(present & ~v.rlike(BOOLEAN_PATTERN)).alias(f"{c}__nonbool"),
            F.count_if(present).alias(f"{c}__present"),
        ]
    row = parsed_raw.agg(*aggs).collect()[0].asDict()
    types: dict[str, str] = {}
    for c in STORAGE_COLUMNS:
        if c in fixed:
            types[c] = fixed[c]
        elif row[f"{c}__present"] == 0:
            types[c] = "string"
        elif row[f"{c}__nonint"] == 0:
            types[c] = "bigint"
        elif row[f"{c}__nondouble"] == 0:
            types[c] = "double"
        elif row[f"{c}__nonbool"] == 0:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def bind_export_text(
    lines: DataFrame, files: DataFrame | None = None, broadcast_limit: int = HEADER_BROADCAST_LIMIT
) -> DataFrame:
    """Data lines with the right field count, every storage column bound by name as text."""
    text, data = _data_lines(lines)
    joined = _join_headers(data, _file_headers(text, files), broadcast_limit).where(F.size("_fields") == F.col("_width"))
    cols = []
    for i, c in enumerate(STORAGE_COLUMNS):
        raw = F.get(F.col("_fields"), F.col(f"_p{i}") - 1)
        cols.append(F.when(raw != "", raw).alias(c))
    return joined.select("path", "line_no", F.col(USER).cast("bigint").alias(USER), *cols)


def read_exports_inferred(lines: DataFrame, files: DataFrame | None, fixed: dict[str, str]) -> DataFrame:
    """Export rows with types inferred from the contents, except the fixed columns.

    A field that does not parse as its column's inferred type becomes null.
    """
    bound = bind_export_text(lines, files)
    types = infer_export_types(bound, fixed)
    out = []
    for c in STORAGE_COLUMNS:
        t = types[c]
        if t == "boolean":
            out.append(F.when(F.col(c).rlike(BOOLEAN_PATTERN), F.lower(F.col(c)) == "true").alias(c))
        elif t == "string":
            out.append(F.col(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return bound.select("path", "line_no", USER, *out)
