"""DuckDB subqueries that parse the six page formats from a ``landed_pages`` view.

Each ``*_RECORDS`` subquery has one row per record of a valid page, plus a row with ``record_no`` 0 per page.
``ok`` is false for invalid records and pages.
"""

from collections.abc import Iterable

from dugout.functions.values_sql import (
    compact_date,
    expand_template,
    iso_date,
    number,
    present,
    trim_whitespace,
    whole,
)
from dugout.sources.registry import EXPORTS, SOURCES

PAGE_COLUMNS_SQL = "page_id, table_name, division, run_date, fetched_at"
NEWEST_PAGE_FIRST = "run_date DESC, fetched_at DESC, page_id DESC"
TABLE_NAMES = f"""(SELECT unnest([{expand_template("'#'", SOURCES)}]) AS table_name)"""

_EXPECTED_FIELD_COUNT = f"CASE table_name {' '.join(f'WHEN {name!r} THEN {len(s.layout)}' for name, s in SOURCES.items())} END"

# Casting a BLOB to VARCHAR escapes non-printable and non-ASCII bytes as \xNN, so unescape them.
PAGE_TEXT = r"""
    array_to_string(list_transform(string_split(coalesce(body::VARCHAR, ''), '\x'),
        lambda piece, i: CASE WHEN i = 1 THEN piece ELSE chr(('0x' || piece[1:2])::INT) || piece[3:] END), '')
"""


def pages(table_names: Iterable[str]) -> str:
    """Build a subquery for the pages of the given tables, with their decoded ``text``."""
    return f"""(SELECT {PAGE_COLUMNS_SQL}, {PAGE_TEXT} AS text FROM landed_pages WHERE table_name IN ({expand_template("'#'", table_names)}))"""


def between(text: str, start: str, end: str) -> str:
    """Build an expression that extracts the substring between the first ``start`` and the next ``end``."""
    after_start = f"substr({text}, strpos({text}, '{start}') + {len(start)})"
    has_delimiters = f"contains({text}, '{start}') AND contains({after_start}, '{end}')"
    return f"CASE WHEN {has_delimiters} THEN split_part({after_start}, '{end}', 1) END"


def _delimited_records_sql(
    table_names: Iterable[str], content_expr: str, fields_expr: str, is_valid_expr: str
) -> str:
    return rf"""(
        WITH cut AS (
            SELECT {PAGE_COLUMNS_SQL}, list_filter(regexp_split_to_array({content_expr}, '\r?\n'),
                   lambda l: {trim_whitespace("l")} != '') AS lines
            FROM {pages(table_names)}
        ), numbered AS (
            SELECT {PAGE_COLUMNS_SQL}, unnest(range(greatest(len(lines), 1))) AS record_no, unnest(lines) AS line FROM cut
        ), checked AS (
            SELECT {PAGE_COLUMNS_SQL}, record_no, {fields_expr} AS f, coalesce({is_valid_expr}, false) AS ok FROM numbered
        )
        SELECT * FROM checked QUALIFY record_no = 0 OR arg_min(ok, record_no) OVER (PARTITION BY page_id)
    )"""


def _json_records_sql(
    table_name: str, array_expr: str, fields_expr: str, is_valid_expr: str
) -> str:
    return f"""(
        WITH cut AS (
            SELECT {PAGE_COLUMNS_SQL}, {array_expr} AS array_text FROM {pages([table_name])}
        ), parsed AS (
            SELECT {PAGE_COLUMNS_SQL}, json_extract(CASE WHEN json_valid(array_text) THEN array_text END, '$[*]') AS items FROM cut
        ), numbered AS (
            SELECT {PAGE_COLUMNS_SQL}, generate_subscripts(items, 1) AS record_no, unnest(items) AS item FROM parsed
        )
        SELECT {PAGE_COLUMNS_SQL}, record_no, {fields_expr} AS f, coalesce({is_valid_expr}, false) AS ok FROM numbered
        UNION ALL SELECT {PAGE_COLUMNS_SQL}, 0, NULL, items IS NOT NULL FROM parsed
    )"""


_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*),'
_CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line || ',', '(?:{_CSV_FIELD})+') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD}', 1),
        lambda v: CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END
    ) END
"""
_FIELD_COUNT_CHECK = f"len(f) = {_EXPECTED_FIELD_COUNT} OR len(f) = {_EXPECTED_FIELD_COUNT} + 1 AND f[-1] = ''"

SALARY_LIST = between("text", "semicolons(;)</P><hr><P>", "<hr><center>Statistical")

EXPORT_RECORDS = _delimited_records_sql(
    EXPORTS, "text", _CSV_FIELDS, f"len(f) = {_EXPECTED_FIELD_COUNT}"
)
FEED_RECORDS = _delimited_records_sql(
    ["player_games"],
    r"regexp_replace(text, '(?sm)^\*-ADI.*', '')",
    "string_split(line, ':')",
    _FIELD_COUNT_CHECK,
)
SALARY_RECORDS = _delimited_records_sql(
    ["draftkings", "fanduels"],
    f"replace({SALARY_LIST}, ';;;;;', ';;;;')",
    "string_split(line, ';')",
    _FIELD_COUNT_CHECK,
)
LEADERBOARD_RECORDS = _json_records_sql(
    "statcast_batters",
    between("text", "var leaderboard_data = ", "}];") + " || '}]'",
    "list_transform(json_extract_string(item, '$.*'), lambda v: replace(v, '%', ''))",
    "len(f) = 20 AND NOT list_has_any(json_type(item, '$.*'), ['OBJECT', 'ARRAY', 'BOOLEAN'])",
)
ODDS_RECORDS = _json_records_sql(
    "vegas_lines",
    r"regexp_extract(text, '(?s)\[.*\]')",
    """json_extract_string(item, ['$.team', '$.opponent', '$."line:"', '$.line', '$.moneyline', '$.overunder',
                                  '$.projected', '$.projectedchange.value'])""",
    f"{trim_whitespace('f[1]')} != ''",
)


def _hourly_cells_sql(label: str) -> str:
    row_html = f"regexp_extract(block, '<tr><td[^>]*>{label}</td>(.*?)</tr>', 1)"
    return f"regexp_extract_all({row_html}, '<td[^>]*>(.*?)</td>', 1)"


_BLOCK_HEADER_PATTERN = (
    r"(?s)^[^\x{96}]*? at ([^\x{96}]+)\x{96} ((\d\d?):(\d\d) (\w+)) -(.*)"
)

FORECAST_RECORDS = rf"""(
    WITH cut AS (
        SELECT {PAGE_COLUMNS_SQL}, text != '' AS sound, string_split(text, 'target="_blank" class="weather">') AS blocks
        FROM {pages(["weather_today"])}
    ), numbered AS (
        SELECT {PAGE_COLUMNS_SQL}, sound, generate_subscripts(blocks, 1) - 1 AS record_no, unnest(blocks) AS block FROM cut
    ), pieces AS (
        SELECT *, regexp_extract(block, '{_BLOCK_HEADER_PATTERN}', ['home', 'clock', 'h', 'mm', 'zone', 'rest']) AS opening,
               nullif(regexp_extract(block, 'Wind: <br>Avg (\S+) mph<br>', 1), '') AS speed,
               nullif(regexp_extract(block, '/weather/wind/\d+/([nsew]|[ns][ew]|[ne]ne|[es]se|[sw]sw|[wn]nw)\.gif', 1),
                   '')
                   AS bearing,
               {_hourly_cells_sql("Time:")} AS times, {_hourly_cells_sql("Temp:")} AS temps, {_hourly_cells_sql("Humidity:")} AS humidities,
               {_hourly_cells_sql("Feels like:")} AS feels, {_hourly_cells_sql("Condition:")} AS skies, {_hourly_cells_sql("Precip%:")} AS precips
        FROM numbered
    )
    SELECT *, strpos(opening.rest, 'may neutralize some weather') BETWEEN 1 AND 500 AS roof,
           strpos(opening.rest, 'weather details are not relevant') BETWEEN 1 AND 500 AS dome,
           try_cast(opening.h AS INT) AS start_hour,
           coalesce(list_position(list_transform(times, lambda t: {number("t")}), start_hour), 1) AS slot,
           CASE WHEN record_no = 0 THEN sound ELSE start_hour IS NOT NULL AND (
               dome OR speed IS NOT NULL AND bearing IS NOT NULL
               AND [{expand_template("len(#)", ["times", "temps", "humidities", "feels", "skies", "precips"])}] = [9, 9, 9, 9, 9,
                   9]
           ) END AS ok
    FROM pieces
)"""

_RECORDS_BY_TABLE = {
    **dict.fromkeys(EXPORTS, EXPORT_RECORDS),
    "player_games": FEED_RECORDS,
    "draftkings": SALARY_RECORDS,
    "fanduels": SALARY_RECORDS,
    "statcast_batters": LEADERBOARD_RECORDS,
    "vegas_lines": ODDS_RECORDS,
    "weather_today": FORECAST_RECORDS,
}

_VALIDATION_QUERIES = [
    f"SELECT {PAGE_COLUMNS_SQL}, record_no, ok FROM {records}"
    for records in dict.fromkeys(_RECORDS_BY_TABLE.values())
]
ALL_RECORDS = f"({' UNION ALL '.join(_VALIDATION_QUERIES)})"


def good(records_sql: str, newest_only: bool = False) -> str:
    """Build a subquery for the valid records, optionally only from the newest valid page per table and division."""
    newest_page_filter = f"""
        QUALIFY page_id = first_value(page_id) OVER (PARTITION BY table_name, division ORDER BY {NEWEST_PAGE_FIRST})
    """
    return f"(SELECT * FROM (SELECT * FROM {records_sql} WHERE ok {newest_page_filter if newest_only else ''}) WHERE record_no > 0)"


def typed_rows_sql(*table_names: str, newest_only: bool = False) -> str:
    """Build a subquery for the typed rows of tables that share a schema and map fields to it by position."""
    parsers = {"string": present, "double": number, "bigint": whole}
    parsers["date"] = compact_date if table_names[0] == "player_games" else iso_date
    columns = {
        name: parsers[data_type](f"f[{i}]")
        for i, (name, data_type) in enumerate(SOURCES[table_names[0]].layout.items(), 1)
    }
    if _RECORDS_BY_TABLE[table_names[0]] == SALARY_RECORDS:
        columns["p_h"] = f"CASE WHEN {number('f[2]')} = 1 THEN 'p' ELSE 'h' END"
    select_list = ", ".join(f'{sql} AS "{name}"' for name, sql in columns.items())
    return f"""(
        SELECT {PAGE_COLUMNS_SQL}, record_no::INT AS record_no, {select_list}
        FROM {good(_RECORDS_BY_TABLE[table_names[0]], newest_only)} WHERE table_name IN ({expand_template("'#'", table_names)})
    )"""


ODDS_ROWS = f"""(
    SELECT {PAGE_COLUMNS_SQL}, record_no::INT AS record_no, {trim_whitespace("f[1]")} AS team,
           CASE WHEN contains(f[2], ' ') THEN {trim_whitespace("substr(f[2], strpos(f[2], ' '))")} END AS oppo,
           {number("coalesce(f[3], f[4])")} AS line, {whole("f[5]")} AS moneyline, {number("f[6]")} AS over_under,
           {number("f[7]")} AS projected_runs, {number("f[8]")} AS projected_runs_change, run_date AS today
    FROM {good(ODDS_RECORDS)}
)"""

FORECAST_BLOCKS = f"""(
    SELECT *, {trim_whitespace("opening.home")} AS team, roof OR team IN ('San Francisco Giants', 'Fogmere Gulls') AS roofed,
           round((opening.h || '.' || opening.mm)::DOUBLE + CASE start_hour WHEN 12 THEN 0 ELSE 12 END
                 + CASE opening.zone WHEN 'CDT' THEN 1 WHEN 'MDT' THEN 2 WHEN 'PDT' THEN 3 ELSE 0 END, 2) AS game_time,
           CASE right(bearing, 2)
               WHEN 's' THEN 'Out to CF' WHEN 'se' THEN 'Out to LF' WHEN 'sw' THEN 'Out to RF' WHEN 'w' THEN 'L to R'
               WHEN 'n' THEN 'In from CF' WHEN 'ne' THEN 'In from RF' WHEN 'nw' THEN 'In from LF' WHEN 'e' THEN 'R to L'
           END AS direction
    FROM {good(FORECAST_RECORDS)}
)"""

FORECAST_ROWS = f"""(
    SELECT {PAGE_COLUMNS_SQL}, record_no::INT AS record_no, team, run_date AS today, game_time, NULL::DOUBLE AS adi,
           if(dome, 80, {number("temps[slot]")}) AS "temp", if(dome, 50, {number("humidities[slot]")}) AS humidity,
           if(dome, 80, {number("feels[slot]")}) AS feels_like,
           CASE WHEN roofed THEN 'Roof' WHEN dome THEN 'Dome' ELSE {trim_whitespace("skies[slot]")} END AS w_condition,
           if(roofed OR dome, 0, {number("precips[slot]")}) AS precip_perc,
           if(roofed OR dome, 0, {number("speed")}) AS w_speed, if(roofed OR dome, 'N/A', direction) AS w_dir
    FROM {FORECAST_BLOCKS}
)"""
