"""DuckDB statements of what the jobs return, used to check them on small tables.

Each statement reads the tables as views named after them (result_archive,
export_lines, export_files, packed_results) and states a job's result in
plain SQL, independently of the Spark plan.  The export parsing statement is
assembled from the storage layout so that every job that reads exports shares
one statement of the parsing rules.
"""

from __future__ import annotations

from typestats.schema import STORAGE_COLUMNS, STORAGE_TYPES

_DOUBLE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BIGINT = r"[+-]?[0-9]+"
_BOOLEAN = r"(?i)(true|false)"


def _typed(raw: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN regexp_full_match({raw}, '{_DOUBLE}') THEN TRY_CAST({raw} AS DOUBLE) END"
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({raw}, '{_BIGINT}') THEN TRY_CAST({raw} AS BIGINT) END"
    if kind == "boolean":
        return f"CASE WHEN regexp_full_match({raw}, '{_BOOLEAN}') THEN lower({raw}) = 'true' END"
    return raw


def _parsed() -> str:
    raws = ",\n  ".join(
        f"nullif(f[list_position(hdr, '{c}')], '') AS r_{c}, list_position(hdr, '{c}') AS p_{c}" for c in STORAGE_COLUMNS
    )
    typed = ",\n  ".join(f"{_typed('r_' + c, STORAGE_TYPES[c])} AS \"{c}\"" for c in STORAGE_COLUMNS)
    bad = ", ".join(
        f"CASE WHEN r_{c} IS NOT NULL AND ({_typed('r_' + c, STORAGE_TYPES[c])}) IS NULL THEN p_{c} END"
        for c in STORAGE_COLUMNS if STORAGE_TYPES[c] != "string"
    )
    return f"""
parsed_lines AS (
  SELECT path, line_no, line, regexp_replace(line, '\\r$', '') AS txt FROM export_lines
),
headers AS (
  SELECT p.path, string_split(p.txt, '|') AS hdr, ef.user_id
  FROM parsed_lines p LEFT JOIN export_files ef ON ef.path = p.path
  WHERE p.line_no = 0
),
bound AS (
  SELECT d.path, d.line_no, d.line, h.user_id, h.hdr, string_split(d.txt, '|') AS f
  FROM parsed_lines d JOIN headers h ON h.path = d.path
  WHERE d.line_no > 0 AND d.txt <> ''
),
raw_fields AS (
  SELECT path, line_no, line, user_id, hdr, len(f) = len(hdr) AS count_ok,
  {raws}
  FROM bound
),
typed AS (
  SELECT path, line_no, line, user_id, hdr, count_ok,
  {typed},
  least({bad}) AS first_bad
  FROM raw_fields
),
checked AS (
  SELECT *, CASE WHEN NOT count_ok THEN 'field_count' WHEN first_bad IS NOT NULL THEN 'bad_value' END AS reason,
         CASE WHEN count_ok AND first_bad IS NOT NULL THEN hdr[first_bad] END AS "column"
  FROM typed
),
valid AS (
  SELECT path, line_no, user_id, {", ".join(f'"{c}"' for c in STORAGE_COLUMNS)} FROM checked WHERE reason IS NULL
)"""


_COLS = ", ".join(f'"{c}"' for c in STORAGE_COLUMNS)
_HIST = _COLS + ", user_id"


def _merged(time_sql: str = "((\"timestamp\" + 500) // 1000) * 1000", sources: str = "both") -> str:
    inputs = []
    if sources in ("both", "archive"):
        inputs.append(f"SELECT {_HIST} FROM result_archive")
    if sources == "both":
        inputs.append(f"SELECT {_HIST} FROM valid")
    union = "\n    UNION ALL ".join(inputs)
    others = [c for c in STORAGE_COLUMNS + ["user_id"] if c != "_id"]
    norm = ", ".join(
        f"nullif(\"{c}\", -1) AS \"{c}\"" if c == "quoteLength" else (f"{time_sql} AS \"timestamp\"" if c == "timestamp" else f"\"{c}\"")
        for c in STORAGE_COLUMNS + ["user_id"]
    )
    aggs = ", ".join(f"max(\"{c}\") AS \"{c}\"" for c in others)
    return f"""
normalized AS (
  SELECT {norm} FROM (
    {union}
  )
),
merged AS (
  SELECT "_id", {aggs} FROM normalized GROUP BY "_id"
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_RECENCY = """
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST, "_id" DESC) - 1 AS idx
  FROM merged
)"""

_GLOBAL_RECENCY = """
indexed AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, "_id" DESC) - 1 AS idx
  FROM merged
)"""


def _summary(group: str) -> str:
    part = f"PARTITION BY {group}" if group else ""
    grp = f"GROUP BY {group}" if group else ""
    sel = f"{group}, " if group else ""
    tot_join = f"t.{group} = w.{group}" if group else "TRUE"
    return f"""
win AS (SELECT * FROM indexed WHERE idx < 1000),
best AS (
  SELECT {sel}wpm, idx, row_number() OVER ({part} ORDER BY wpm DESC, idx DESC) AS r FROM win WHERE wpm IS NOT NULL
),
worst AS (
  SELECT {sel}wpm, idx, row_number() OVER ({part} ORDER BY wpm ASC, idx DESC) AS r FROM win WHERE wpm IS NOT NULL
),
wstats AS (
  SELECT {sel}CAST(CAST(sum(CAST(wpm AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(wpm) AS mean_wpm,
         sum(coalesce("restartCount", 0)) / count(*) AS restart_rate
  FROM win {grp}
),
totals AS (SELECT {sel}count(*) AS total_rows FROM merged {grp})"""


def _summary_select(group: str) -> str:
    if group:
        return f"""
SELECT t.{group}, t.total_rows, w.mean_wpm, b.wpm AS best_wpm, b.idx AS best_index, x.wpm AS worst_wpm, x.idx AS worst_index
FROM totals t JOIN wstats w ON w.{group} = t.{group}
LEFT JOIN best b ON b.{group} = t.{group} AND b.r = 1
LEFT JOIN worst x ON x.{group} = t.{group} AND x.r = 1"""
    return """
SELECT t.total_rows, w.mean_wpm, b.wpm AS best_wpm, b.idx AS best_index, x.wpm AS worst_wpm, x.idx AS worst_index
FROM totals t LEFT JOIN wstats w ON TRUE
LEFT JOIN (SELECT * FROM best WHERE r = 1) b ON TRUE
LEFT JOIN (SELECT * FROM worst WHERE r = 1) x ON TRUE"""


ARCHIVE_HISTORY = _with(_merged(sources="archive").lstrip(","))

READ_EXPORTS_VALIDATED = _with(_parsed()) + "\nSELECT * FROM valid"

EXPORT_LINE_VALIDATION = _with(_parsed()) + """
SELECT path, line_no, reason, "column", line FROM checked WHERE reason IS NOT NULL"""

MERGE_INTO_ARCHIVE = _with(_parsed(), _merged()) + f"\nSELECT {_HIST} FROM merged"

MERGE_TRUNCATED_TIME = _with(_parsed(), _merged("(\"timestamp\" // 1000) * 1000")) + f"\nSELECT {_HIST} FROM merged"

RECENT_SUMMARY = _with(_parsed(), _merged(), _RECENCY, _summary("user_id")) + _summary_select("user_id")

GLOBAL_RECENT_SUMMARY = _with(_parsed(), _merged(), _GLOBAL_RECENCY, _summary("")) + _summary_select("")

_LATEST = """
latest AS (
  SELECT user_id, path, seq FROM (
    SELECT user_id, path, seq, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, path DESC) AS r
    FROM (SELECT user_id, path,
                 coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]+)', 1), '') AS BIGINT),
                          CASE WHEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]+)', 1) = '' THEN 0 END) AS seq
          FROM export_files)
  ) WHERE r = 1
)"""

LATEST_EXPORT = _with(_LATEST) + "\nSELECT user_id, path, seq FROM latest"

EXPORT_MANIFEST = """
SELECT f.path, f.user_id,
       coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(f.path, '([^/]*)$', 1), '([0-9]+)', 1), '') AS BIGINT), 0) AS seq,
       CAST(coalesce(s.size_bytes, 0) AS BIGINT) AS size_bytes
FROM export_files f
LEFT JOIN (SELECT path, sum(octet_length(encode(line)) + 1) AS size_bytes FROM export_lines GROUP BY path) s ON s.path = f.path"""

STATS_REPORT = _with(_parsed(), _merged(), _RECENCY, _summary("user_id"), _LATEST) + """
SELECT t.user_id, l.path AS latest_path, w.restart_rate, t.total_rows, w.mean_wpm,
       b.wpm AS best_wpm, b.idx AS best_index, x.wpm AS worst_wpm, x.idx AS worst_index
FROM totals t JOIN wstats w ON w.user_id = t.user_id
LEFT JOIN best b ON b.user_id = t.user_id AND b.r = 1
LEFT JOIN worst x ON x.user_id = t.user_id AND x.r = 1
LEFT JOIN latest l ON l.user_id = t.user_id"""


def _board(group: str, k: int = 15, with_user: bool = False) -> str:
    part = f"PARTITION BY {group}" if group else ""
    sel = f"{group}, " if group else ""
    usr = ", user_id AS u" if with_user else ""
    return f"""
win AS (SELECT * FROM indexed WHERE idx < 1000),
b AS (SELECT {sel}wpm, idx{usr} FROM (SELECT *, row_number() OVER ({part} ORDER BY wpm DESC, idx DESC) AS r FROM win WHERE wpm IS NOT NULL) WHERE r <= {k}),
w AS (SELECT {sel}wpm, idx{usr} FROM (SELECT *, row_number() OVER ({part} ORDER BY wpm ASC, idx DESC) AS r FROM win WHERE wpm IS NOT NULL) WHERE r <= {k}),
e AS (SELECT {sel}wpm, idx{usr} FROM (SELECT *, row_number() OVER ({part} ORDER BY idx DESC) AS r FROM win) WHERE r <= {k}),
bp AS (SELECT *, row_number() OVER ({part} ORDER BY idx DESC) - 1 AS pos FROM b),
wp AS (SELECT *, row_number() OVER ({part} ORDER BY idx DESC) - 1 AS pos FROM w),
ep AS (SELECT *, row_number() OVER ({part} ORDER BY idx DESC) - 1 AS pos FROM e),
keys AS (SELECT {sel}pos FROM bp UNION SELECT {sel}pos FROM wp UNION SELECT {sel}pos FROM ep)"""


def _board_select(group: str, with_user: bool = False) -> str:
    on = (lambda a: f"{a}.{group} = k.{group} AND {a}.pos = k.pos") if group else (lambda a: f"{a}.pos = k.pos")
    sel = f"k.{group}, " if group else ""
    cols = []
    for t in ("b", "w", "e"):
        cols += [f"{t}p.wpm AS wpm_{t}", f"{t}p.idx AS index_{t}"] + ([f"{t}p.u AS user_{t}"] if with_user else [])
    return f"""
SELECT {sel}k.pos, {", ".join(cols)}
FROM keys k LEFT JOIN bp ON {on('bp')} LEFT JOIN wp ON {on('wp')} LEFT JOIN ep ON {on('ep')}"""


LEADERBOARD = _with(_parsed(), _merged(), _RECENCY, _board("user_id")) + _board_select("user_id")

GLOBAL_LEADERBOARD = _with(_parsed(), _merged(), _GLOBAL_RECENCY, _board("", with_user=True)) + _board_select("", True)

_ARCHIVE_MERGED = _merged(sources="archive")


def _analysis_select(extra: str = "") -> str:
    cols = ", ".join(
        ("make_timestamp(CAST(\"timestamp\" AS BIGINT) * 1000) AS \"timestamp\"" if c == "timestamp" else f"\"{c}\"")
        for c in STORAGE_COLUMNS
    )
    return f"SELECT {cols}, user_id, idx AS \"index\" FROM indexed {extra}"


RECENT_WINDOW = _with(_ARCHIVE_MERGED, _RECENCY) + "\n" + _analysis_select("WHERE idx < 1000")

RECENCY_INDEX = _with(_ARCHIVE_MERGED, _RECENCY) + "\n" + _analysis_select()

GLOBAL_TIME_INDEX = _with(_ARCHIVE_MERGED) + """
SELECT "_id", user_id, "timestamp", row_number() OVER (ORDER BY "timestamp" ASC NULLS FIRST, "_id" ASC) - 1 AS "index"
FROM merged"""

TOP_K_FASTEST = _with(_ARCHIVE_MERGED, _RECENCY) + """
SELECT user_id, pos, "_id", wpm, "timestamp", idx AS "index" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY wpm DESC, idx DESC) - 1 AS pos FROM indexed WHERE wpm IS NOT NULL
) WHERE pos < 20"""

BOTTOM_K_SLOWEST = _with(_ARCHIVE_MERGED, _RECENCY) + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) - 1 AS pos, "_id", wpm, "timestamp", idx AS "index" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY wpm ASC, idx DESC) AS r FROM indexed WHERE wpm IS NOT NULL
) WHERE r <= 15"""

EARLIEST_K = _with(_ARCHIVE_MERGED, _RECENCY) + """
SELECT user_id, pos, "_id", wpm, "timestamp", idx AS "index" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) - 1 AS pos FROM indexed
) WHERE pos < 15"""

HISTORY_BEFORE_WINDOW = _with(_ARCHIVE_MERGED, _RECENCY) + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY wpm DESC NULLS LAST, idx DESC) - 1 AS "rank",
       "_id", wpm, "timestamp", idx AS "index"
FROM indexed WHERE idx >= 1000"""

USER_LIFETIME_STATS = _with(_ARCHIVE_MERGED) + """
SELECT user_id, count(*) AS tests, CAST(CAST(sum(CAST(wpm AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(wpm) AS mean_wpm,
       sum(coalesce("restartCount", 0)) / count(*) AS restart_rate,
       max(wpm) AS best_wpm, min(wpm) AS worst_wpm, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM merged GROUP BY user_id"""

WPM_HISTOGRAM = _with(_ARCHIVE_MERGED) + """,
b AS (SELECT user_id, min(wpm) AS lo, max(wpm) AS hi FROM merged WHERE wpm IS NOT NULL GROUP BY user_id),
c AS (
  SELECT m.user_id,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(40, CAST(floor((m.wpm - b.lo) / ((b.hi - b.lo) / 40.0)) AS INTEGER) + 1) END AS bin,
         count(*) AS tests
  FROM merged m JOIN b ON b.user_id = m.user_id WHERE m.wpm IS NOT NULL GROUP BY ALL
)
SELECT b.user_id, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (g.bin - 1) * ((b.hi - b.lo) / 40.0) END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + g.bin * ((b.hi - b.lo) / 40.0) END AS upper,
       coalesce(c.tests, 0) AS tests
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 41)) g
LEFT JOIN c ON c.user_id = b.user_id AND c.bin = g.bin"""

_HALF_OK = "({h} IS NOT NULL AND {h} >= 0 AND {h} < 281474976710656)"


def _restored(s: str) -> str:
    hi, lo = f"{s}.high", f"{s}.low"
    ok = _HALF_OK.format(h=hi) + " AND " + _HALF_OK.format(h=lo)
    return f"CASE WHEN {s} IS NOT NULL AND {ok} THEN printf('%012x', {hi}) || printf('%012x', {lo}) END"


RESTORE_PACKED_IDS = f"""
SELECT user_id, "index", "_id".high AS high, "_id".low AS low,
       {_restored('"_id"')} AS restored,
       CASE WHEN "_id" IS NULL OR "_id".high IS NULL OR "_id".low IS NULL THEN 'null'
            WHEN {_HALF_OK.format(h='"_id".high')} AND {_HALF_OK.format(h='"_id".low')} THEN 'ok'
            ELSE 'out_of_range' END AS status
FROM packed_results"""

FLAGGED_PERSONAL_BESTS = f"""
SELECT user_id, "index", {_restored('"_id"')} AS reconstructed, wpm, acc, mode, mode2, language, "timestamp"
FROM packed_results WHERE "isPb" = 'true'"""

_JOINED_COUNTERS = """CASE WHEN "charStats" IS NULL OR "charStats".field_0 IS NULL THEN NULL
     WHEN "charStats".field_1 IS NULL THEN CAST("charStats".field_0 AS VARCHAR)
     WHEN "charStats".field_2 IS NULL THEN concat_ws(',', "charStats".field_0, "charStats".field_1)
     WHEN "charStats".field_3 IS NULL THEN concat_ws(',', "charStats".field_0, "charStats".field_1, "charStats".field_2)
     ELSE concat_ws(',', "charStats".field_0, "charStats".field_1, "charStats".field_2, "charStats".field_3) END"""

PACKED_TO_STORAGE = "SELECT " + ", ".join(
    (f"{_restored(chr(34) + '_id' + chr(34))} AS \"_id\"" if c == "_id" else
     f"{_JOINED_COUNTERS} AS \"charStats\"" if c == "charStats" else
     "CAST(epoch_ms(\"timestamp\") AS BIGINT) AS \"timestamp\"" if c == "timestamp" else f"\"{c}\"")
    for c in STORAGE_COLUMNS
) + ", user_id FROM packed_results"

NORMALIZED_EXPORT = "SELECT " + ", ".join(
    ("coalesce(\"isPb\" = 'true', false) AS \"isPb\"" if c == "isPb" else
     "coalesce(\"quoteLength\", -1) AS \"quoteLength\"" if c == "quoteLength" else f"\"{c}\"")
    for c in STORAGE_COLUMNS if c != "charStats"
) + ", user_id, " + ", ".join(
    f"TRY_CAST(string_split(\"charStats\", ',')[{i + 1}] AS INTEGER) AS {n}"
    for i, n in enumerate(["correct", "incorrect", "extra", "missed"])
) + " FROM result_archive"

_ALL_ARCHIVE = STORAGE_COLUMNS + ["user_id"]

COLUMN_CARDINALITY = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM result_archive"
    for c in _ALL_ARCHIVE
)

CONSTANT_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(\"{c}\") AS non_null, "
    f"(count(*) > 0 AND count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) = 1) AS is_constant FROM result_archive"
    for c in _ALL_ARCHIVE
)

_VERSIONS = """
versions AS (SELECT DISTINCT * FROM normalized),
agg AS (
  SELECT "_id", count(*) AS versions FROM versions GROUP BY "_id" HAVING count(*) >= 2
)"""

MERGE_CONFLICT_REPORT = _with(_parsed(), _merged(), _VERSIONS) + """
SELECT a."_id", m.user_id, a.versions,
       NOT EXISTS (SELECT 1 FROM versions v WHERE v."_id" = a."_id" AND """ + " AND ".join(
    f"v.\"{c}\" IS NOT DISTINCT FROM m.\"{c}\"" for c in _ALL_ARCHIVE if c != "_id"
) + """) AS mixed
FROM agg a JOIN merged m ON m."_id" = a."_id\""""

EXPORT_ROWS_INDEXED = _with(_parsed()) + "\nSELECT path, user_id, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS \"index\", " + ", ".join(
    ("make_timestamp(\"timestamp\" * 1000) AS \"timestamp\"" if c == "timestamp" else f"\"{c}\"") for c in STORAGE_COLUMNS
) + " FROM valid"

PERSONAL_BEST_TIMELINE = _with(_parsed(), _merged()) + """,
prior AS (
  SELECT *, max(wpm) OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST, "_id" ASC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
  FROM merged
)
SELECT user_id, "_id", "timestamp", wpm, previous_best, coalesce("isPb" = 'true', false) AS flagged
FROM prior WHERE wpm IS NOT NULL AND (previous_best IS NULL OR wpm > previous_best)"""


def _fmt(x: str) -> str:
    """Shortest round-trip decimal text of a double (DuckDB prints it that way), 'null' for null."""
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


def _ifmt(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


def _summary_text_rows(src: str) -> str:
    return f"""
SELECT user_id, 1 AS line_no, 'Total rows: ' || {_ifmt('total_rows')} AS text FROM {src}
UNION ALL SELECT user_id, 2, 'Mean (recent 1000): ' || {_fmt('mean_wpm')} FROM {src}
UNION ALL SELECT user_id, 3, 'PB (recent 1000): ' || {_fmt('best_wpm')} || ' (' || {_ifmt('best_index')} || ')' FROM {src}
UNION ALL SELECT user_id, 4, 'Worst (recent 1000): ' || {_fmt('worst_wpm')} || ' (' || {_ifmt('worst_index')} || ')' FROM {src}"""


_SUMMARY_TABLE = """
summary AS (
SELECT t.user_id, t.total_rows, w.mean_wpm, b.wpm AS best_wpm, b.idx AS best_index, x.wpm AS worst_wpm, x.idx AS worst_index,
       w.restart_rate
FROM totals t JOIN wstats w ON w.user_id = t.user_id
LEFT JOIN best b ON b.user_id = t.user_id AND b.r = 1
LEFT JOIN worst x ON x.user_id = t.user_id AND x.r = 1
)"""

APPEND_RUN = _with(_parsed(), _merged(), _RECENCY, _summary("user_id"), _SUMMARY_TABLE) + _summary_text_rows("summary")


def _pad_left(x: str, w: int) -> str:
    return f"CASE WHEN length({x}) >= {w} THEN {x} ELSE lpad({x}, {w}, ' ') END"


def _pad_right(x: str, w: int) -> str:
    return f"CASE WHEN length({x}) >= {w} THEN {x} ELSE rpad({x}, {w}, ' ') END"


def _padded_cols() -> str:
    cols = []
    for t in ("b", "w", "e"):
        cols.append(f"{_pad_left(f'CAST(wpm_{t} AS VARCHAR)', 6)} AS wpm_{t}")
        cols.append(f"{_pad_right(_pad_left(f'CAST(index_{t} AS VARCHAR)', 5), 7)} AS index_{t}")
    return ", ".join(cols)


_BOARD_TABLE = _board("user_id") + """,
board AS (""" + _board_select("user_id") + """
)"""

PADDED_LEADERBOARD = _with(_parsed(), _merged(), _RECENCY, _BOARD_TABLE) + f"\nSELECT user_id, pos, {_padded_cols()} FROM board"

STATS_REPORT_TEXT = _with(_parsed(), _merged(), _RECENCY, _summary("user_id"), _SUMMARY_TABLE, _LATEST, _board("user_id").replace("win AS (SELECT * FROM indexed WHERE idx < 1000),", "win2 AS (SELECT * FROM indexed WHERE idx < 1000),").replace("FROM win WHERE", "FROM win2 WHERE").replace("FROM win)", "FROM win2)")) + """,
board AS (""" + _board_select("user_id") + f"""
),
padded AS (SELECT user_id, pos, {_padded_cols()} FROM board),
have AS (SELECT s.*, l.path AS latest_path FROM summary s JOIN latest l ON l.user_id = s.user_id)
SELECT user_id, 1 AS line_no, latest_path AS text FROM have
UNION ALL SELECT user_id, 2, 'Restarts: ' || {_fmt('restart_rate')} FROM have
UNION ALL SELECT user_id, 3, 'Total rows: ' || {_ifmt('total_rows')} FROM have
UNION ALL SELECT user_id, 4, 'Mean (recent 1000): ' || {_fmt('mean_wpm')} FROM have
UNION ALL SELECT user_id, 5, 'PB (recent 1000): ' || {_fmt('best_wpm')} || ' (' || {_ifmt('best_index')} || ')' FROM have
UNION ALL SELECT user_id, 6, 'Worst (recent 1000): ' || {_fmt('worst_wpm')} || ' (' || {_ifmt('worst_index')} || ')' FROM have
UNION ALL SELECT user_id, 7, 'Best:' || chr(9) || chr(9) || 'Worst:' || chr(9) || chr(9) || 'Earliest:' FROM have
UNION ALL SELECT user_id, 8, 'wpm_b' || chr(9) || 'index_b' || chr(9) || 'wpm_w' || chr(9) || 'index_w' || chr(9) || 'wpm_e' || chr(9) || 'index_e' FROM have
UNION ALL SELECT p.user_id, CAST(p.pos + 9 AS INTEGER), concat_ws(chr(9), coalesce(wpm_b, ''), coalesce(index_b, ''), coalesce(wpm_w, ''),
       coalesce(index_w, ''), coalesce(wpm_e, ''), coalesce(index_e, ''))
FROM padded p JOIN have h ON h.user_id = p.user_id"""

_SPLIT_COUNTERS = """CASE WHEN "charStats" IS NULL THEN NULL ELSE {'field_0': TRY_CAST(string_split("charStats", ',')[1] AS INTEGER),
 'field_1': TRY_CAST(string_split("charStats", ',')[2] AS INTEGER), 'field_2': TRY_CAST(string_split("charStats", ',')[3] AS INTEGER),
 'field_3': TRY_CAST(string_split("charStats", ',')[4] AS INTEGER)} END"""

_PACKED_ID = """{'high': CAST(('0x' || substr("_id", 1, 12)) AS BIGINT), 'low': CAST(('0x' || substr("_id", 13, 12)) AS BIGINT)}"""


def _compact_cols() -> str:
    out = []
    for c in STORAGE_COLUMNS:
        if c == "_id":
            out.append(f"{_PACKED_ID} AS \"_id\"")
        elif c == "charStats":
            out.append(f"{_SPLIT_COUNTERS} AS \"charStats\"")
        elif c == "timestamp":
            out.append("make_timestamp(CAST(\"timestamp\" AS BIGINT) * 1000) AS \"timestamp\"")
        else:
            out.append(f"\"{c}\"")
    return ", ".join(out)


COMPACT_ARCHIVE = _with(_ARCHIVE_MERGED, _RECENCY) + f"\nSELECT user_id, \"_id\" AS id_text, idx AS \"index\", {_compact_cols()} FROM indexed"

_LATEST_ROWS = """
latest_rows AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.path ORDER BY v.line_no) - 1 AS idx
  FROM valid v JOIN latest l ON l.path = v.path
)"""

COMPACT_LATEST_EXPORT = _with(_parsed(), _LATEST, _LATEST_ROWS) + f"\nSELECT user_id, path, idx AS \"index\", {_compact_cols()} FROM latest_rows"

_PROFILE = """
stats AS (
  SELECT user_id, CAST(CAST(sum(CAST(wpm AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(wpm) AS mean_wpm,
         sum(coalesce("restartCount", 0)) / count(*) AS restart_rate FROM latest_rows GROUP BY user_id
),
worst AS (
  SELECT user_id, 'worst' AS ranking, row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) - 1 AS pos, wpm, idx FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY wpm ASC, idx DESC) AS r FROM latest_rows WHERE wpm IS NOT NULL
  ) WHERE r <= 15
),
earliest AS (
  SELECT user_id, 'earliest' AS ranking, pos, wpm, idx FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST, idx DESC) - 1 AS pos FROM latest_rows
  ) WHERE pos < 15
),
best AS (
  SELECT user_id, 'best' AS ranking, pos, wpm, idx FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY wpm DESC, idx DESC) - 1 AS pos FROM latest_rows WHERE wpm IS NOT NULL
  ) WHERE pos < 20
),
profile AS (
  SELECT l.user_id, l.ranking, l.pos, l.wpm, l.idx AS "index", s.mean_wpm, s.restart_rate
  FROM (SELECT * FROM worst UNION ALL SELECT * FROM earliest UNION ALL SELECT * FROM best) l JOIN stats s ON s.user_id = l.user_id
)"""

EXPORT_PROFILE = _with(_parsed(), _LATEST, _LATEST_ROWS, _PROFILE) + "\nSELECT * FROM profile"

TRANSPOSED_PROFILE = _with(_parsed(), _LATEST, _LATEST_ROWS, _PROFILE) + """,
users AS (SELECT DISTINCT user_id FROM profile WHERE ranking IN ('worst', 'earliest')),
grid AS (SELECT u.user_id, r.ranking, v.variable FROM users u, (VALUES ('worst'), ('earliest')) r(ranking), (VALUES ('wpm'), ('index')) v(variable)),
long AS (
  SELECT user_id, ranking, 'wpm' AS variable, pos, wpm AS value FROM profile WHERE ranking IN ('worst', 'earliest')
  UNION ALL SELECT user_id, ranking, 'index', pos, CAST("index" AS DOUBLE) FROM profile WHERE ranking IN ('worst', 'earliest')
)
SELECT g.user_id, g.ranking, g.variable, """ + ", ".join(
    f"max(CASE WHEN l.pos = {i} THEN l.value END) AS column_{i}" for i in range(15)
) + """
FROM grid g LEFT JOIN long l ON l.user_id = g.user_id AND l.ranking = g.ranking AND l.variable = g.variable
GROUP BY g.user_id, g.ranking, g.variable"""

ARCHIVE_AS_EXPORT_CSV = _with(_parsed(), _merged(), _RECENCY) + "\nSELECT user_id, idx + 1 AS line_no, " + ", ".join(
    f"nullif(\"{c}\", '') AS \"{c}\"" if STORAGE_TYPES[c] == "string" else f"\"{c}\"" for c in STORAGE_COLUMNS
) + " FROM indexed"

_MODE_KEYS = "user_id, mode, mode2"
_MEAN = "CAST(CAST(sum(CAST(wpm AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(wpm)"


def _same_mode(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in ("user_id", "mode", "mode2"))


PER_MODE_SUMMARY = _with(_parsed(), _merged()) + f""",
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY {_MODE_KEYS} ORDER BY "timestamp" DESC NULLS LAST, "_id" DESC) - 1 AS idx
  FROM merged
),
win AS (SELECT * FROM indexed WHERE idx < 1000),
best AS (
  SELECT {_MODE_KEYS}, wpm, idx, row_number() OVER (PARTITION BY {_MODE_KEYS} ORDER BY wpm DESC, idx DESC) AS r
  FROM win WHERE wpm IS NOT NULL
),
worst AS (
  SELECT {_MODE_KEYS}, wpm, idx, row_number() OVER (PARTITION BY {_MODE_KEYS} ORDER BY wpm ASC, idx DESC) AS r
  FROM win WHERE wpm IS NOT NULL
),
wstats AS (
  SELECT {_MODE_KEYS}, {_MEAN} AS mean_wpm, sum(coalesce("restartCount", 0)) / count(*) AS restart_rate
  FROM win GROUP BY {_MODE_KEYS}
),
totals AS (SELECT {_MODE_KEYS}, count(*) AS total_rows FROM merged GROUP BY {_MODE_KEYS})
SELECT t.user_id, t.mode, t.mode2, t.total_rows, w.mean_wpm, b.wpm AS best_wpm, b.idx AS best_index,
       x.wpm AS worst_wpm, x.idx AS worst_index, w.restart_rate
FROM totals t JOIN wstats w ON {_same_mode("t", "w")}
LEFT JOIN best b ON {_same_mode("t", "b")} AND b.r = 1
LEFT JOIN worst x ON {_same_mode("t", "x")} AND x.r = 1"""

RESTART_TREND = _with(_parsed(), _merged()) + f"""
SELECT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS DATE) AS month,
       count(*) AS tests, sum(coalesce("restartCount", 0)) / count(*) AS restarts_per_test, {_MEAN} AS mean_wpm
FROM merged GROUP BY ALL"""

_TRIED = [c for c in STORAGE_COLUMNS + ["user_id"] if c != "_id"]
_TRIED_VALUES = {"quoteLength": 'nullif("quoteLength", -1)', "timestamp": '(("timestamp" + 500) // 1000) * 1000'}

DELETABLE_EXPORTS = _with(_parsed(), _merged(sources="archive")) + """,
tried AS (SELECT path, "_id", """ + ", ".join(f'max({_TRIED_VALUES.get(c, chr(34) + c + chr(34))}) AS "{c}"' for c in _TRIED) + """ FROM valid GROUP BY path, "_id"),
judged AS (SELECT t.path, m."_id" IS NULL AS missing, """ + " OR ".join(f'greatest(t."{c}", m."{c}") IS DISTINCT FROM m."{c}"' for c in _TRIED) + """ AS changed
  FROM tried t LEFT JOIN merged m ON m."_id" = t."_id"),
counted AS (SELECT path, count(*) AS tests, count(*) FILTER (missing) AS missing_tests, count(*) FILTER (NOT missing AND changed) AS changed_tests FROM judged GROUP BY path),
unread AS (SELECT path, count(*) AS invalid_lines FROM checked WHERE reason IS NOT NULL GROUP BY path)
SELECT f.path, f.user_id, coalesce(tests, 0) AS tests, coalesce(missing_tests, 0) AS missing_tests, coalesce(changed_tests, 0) AS changed_tests,
  coalesce(invalid_lines, 0) AS invalid_lines, coalesce(missing_tests, 0) + coalesce(changed_tests, 0) + coalesce(invalid_lines, 0) = 0 AS deletable
FROM export_files f LEFT JOIN counted c ON c.path = f.path LEFT JOIN unread u ON u.path = f.path"""

REBUILD_ARCHIVE = _with(_parsed(), f"""
packed_rows AS (SELECT * FROM ({PACKED_TO_STORAGE}) WHERE "_id" IS NOT NULL)""", _merged().replace("FROM result_archive", "FROM packed_rows")) + f"\nSELECT {_HIST} FROM merged"

ARCHIVE_AUDIT = """
WITH rules AS (SELECT "_id", count(*) OVER ids > 1 AS repeated_id, min(user_id) OVER ids <> max(user_id) OVER ids AS two_owners,
    NOT regexp_full_match("_id", '[0-9a-fA-F]{24}') AS bad_id, "timestamp" % 1000 <> 0 AS raw_time, "quoteLength" = -1 AS sentinel,
    NOT regexp_full_match("charStats", '[0-9]+,[0-9]+,[0-9]+,[0-9]+') AS bad_counters
  FROM result_archive WINDOW ids AS (PARTITION BY "_id"))
SELECT "_id", problem, count(*) AS bad_rows
FROM (UNPIVOT rules ON repeated_id, two_owners, bad_id, raw_time, sentinel, bad_counters INTO NAME problem VALUE broken) WHERE broken GROUP BY ALL"""

_KINDS = "mode, mode2, language"

USER_STANDINGS = _with(_parsed(), _merged()) + f""",
bests AS (SELECT {_KINDS}, user_id, max(wpm) AS best_wpm FROM merged WHERE wpm IS NOT NULL GROUP BY {_KINDS}, user_id)
SELECT {_KINDS}, user_id, best_wpm, rank() OVER (PARTITION BY {_KINDS} ORDER BY best_wpm DESC) AS rank,
  count(*) OVER (PARTITION BY {_KINDS}) AS users,
  (count(*) OVER (PARTITION BY {_KINDS} ORDER BY best_wpm RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - count(*) OVER (PARTITION BY {_KINDS}, best_wpm)) / nullif(count(*) OVER (PARTITION BY {_KINDS}) - 1, 0) AS faster_than
FROM bests"""

SUSPECT_RESULTS = _with(_parsed(), _merged()) + """,
rated AS (SELECT *, median(wpm) OVER (PARTITION BY user_id) AS m, count(*) OVER (PARTITION BY user_id) AS n FROM merged WHERE wpm IS NOT NULL),
apart AS (SELECT *, median(abs(wpm - m)) OVER (PARTITION BY user_id) AS s FROM rated)
SELECT "_id", user_id, "timestamp", wpm, m AS median_wpm, (wpm - m) / s AS score
FROM apart WHERE n >= 30 AND s > 0 AND abs(wpm - m) > 6 * s"""

PRACTICE_SESSIONS = _with(_parsed(), _merged()) + f""",
timed AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause FROM merged WHERE "timestamp" IS NOT NULL),
counted AS (SELECT *, sum(CASE WHEN pause <= 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS place FROM timed)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place DESC) - 1 AS session, min("timestamp") AS start_time, max("timestamp") AS end_time,
  count(*) AS tests, {_MEAN} AS mean_wpm, max(wpm) AS best_wpm, coalesce(sum("restartCount"), 0) / count(*) AS restart_rate
FROM counted GROUP BY user_id, place"""

HISTORY_GAPS = _with(_parsed()) + """,
spans AS (
  SELECT user_id, min(t) AS s, max(t) AS e FROM (
    SELECT user_id, '' AS path, floor(("timestamp" + 500) / 1000.0)::BIGINT * 1000 AS t FROM result_archive
    UNION ALL SELECT user_id, path, floor(("timestamp" + 500) / 1000.0)::BIGINT * 1000 FROM valid) WHERE t IS NOT NULL GROUP BY user_id, path),
ended AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start FROM spans)
SELECT user_id, gap_start, s AS gap_end FROM ended WHERE s > gap_start"""

REPORT_OVER_TIME = _with(_parsed(), _merged()) + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST, "_id" NULLS FIRST) AS p FROM merged),
seen AS (
  SELECT *, avg(wpm) OVER w AS mean_wpm, max(wpm) OVER w AS best_wpm, min(wpm) OVER w AS worst_wpm,
    arg_max(p, (wpm, -p)) FILTER (wpm IS NOT NULL) OVER w AS best_p, arg_min(p, (wpm, p)) FILTER (wpm IS NOT NULL) OVER w AS worst_p,
    sum(coalesce("restartCount", 0)) OVER w / count(*) OVER w AS restart_rate
  FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY p ROWS BETWEEN 999 PRECEDING AND CURRENT ROW))
SELECT "_id", user_id, "timestamp", p AS total_rows, mean_wpm, best_wpm, p - best_p AS best_index, worst_wpm, p - worst_p AS worst_index, restart_rate
FROM seen"""

TAG_EFFECT = _with(_parsed(), _merged()) + f""",
rated AS (SELECT "_id", user_id, ({_KINDS}) AS kind, wpm, list_distinct(string_split(tags, '#')) AS tags FROM merged WHERE wpm IS NOT NULL),
tagged AS (SELECT * FROM (SELECT "_id", user_id, kind, wpm, unnest(tags) AS tag FROM rated) WHERE tag <> ''),
matched AS (
  SELECT t.user_id, t.tag, t."_id", t.wpm, avg(o.wpm) AS usual
  FROM tagged t LEFT JOIN rated o ON o.user_id = t.user_id AND o.kind IS NOT DISTINCT FROM t.kind AND NOT coalesce(list_contains(o.tags, t.tag), false)
  GROUP BY ALL)
SELECT user_id, tag, count(*) AS tests, count(usual) AS matched_tests, avg(wpm) FILTER (usual IS NOT NULL) AS tagged_wpm, avg(usual) AS untagged_wpm
FROM matched GROUP BY user_id, tag"""

ORACLES: dict[str, str] = {
    "read_exports_validated": READ_EXPORTS_VALIDATED,
    "export_line_validation": EXPORT_LINE_VALIDATION,
    "export_manifest": EXPORT_MANIFEST,
    "latest_export": LATEST_EXPORT,
    "export_rows_indexed": EXPORT_ROWS_INDEXED,
    "merge_into_archive": MERGE_INTO_ARCHIVE,
    "merge_truncated_time": MERGE_TRUNCATED_TIME,
    "merge_conflict_report": MERGE_CONFLICT_REPORT,
    "recent_summary": RECENT_SUMMARY,
    "global_recent_summary": GLOBAL_RECENT_SUMMARY,
    "stats_report": STATS_REPORT,
    "leaderboard": LEADERBOARD,
    "global_leaderboard": GLOBAL_LEADERBOARD,
    "recent_window": RECENT_WINDOW,
    "recency_index": RECENCY_INDEX,
    "global_time_index": GLOBAL_TIME_INDEX,
    "top_k_fastest": TOP_K_FASTEST,
    "bottom_k_slowest": BOTTOM_K_SLOWEST,
    "earliest_k": EARLIEST_K,
    "history_before_window": HISTORY_BEFORE_WINDOW,
    "user_lifetime_stats": USER_LIFETIME_STATS,
    "wpm_histogram": WPM_HISTOGRAM,
    "restore_packed_ids": RESTORE_PACKED_IDS,
    "flagged_personal_bests": FLAGGED_PERSONAL_BESTS,
    "packed_to_storage": PACKED_TO_STORAGE,
    "normalized_export": NORMALIZED_EXPORT,
    "column_cardinality": COLUMN_CARDINALITY,
    "constant_column_profile": CONSTANT_COLUMN_PROFILE,
    "personal_best_timeline": PERSONAL_BEST_TIMELINE,
    "per_mode_summary": PER_MODE_SUMMARY,
    "restart_trend": RESTART_TREND,
    "append_run": APPEND_RUN,
    "padded_leaderboard": PADDED_LEADERBOARD,
    "stats_report_text": STATS_REPORT_TEXT,
    "compact_archive": COMPACT_ARCHIVE,
    "compact_latest_export": COMPACT_LATEST_EXPORT,
    "export_profile": EXPORT_PROFILE,
    "transposed_profile": TRANSPOSED_PROFILE,
    "archive_as_export_csv": ARCHIVE_AS_EXPORT_CSV,
}
