"""DuckDB subqueries for the stored tables, each reading from a view with the table's name."""

from collections.abc import Iterable

from dugout.functions.values_sql import (
    compact_date,
    expand_template,
    finite_or_null,
    iso_date,
    number,
    unsigned_number,
)
from dugout.layouts import ARCHIVED_SCHEMAS, STORED_SCHEMAS


def table(name: str) -> str:
    """Return SQL for a stored table with NaN and infinite values replaced by null."""
    double_columns = [
        f'"{column}"'
        for column, dtype in STORED_SCHEMAS[name].items()
        if dtype == "double"
    ]
    return (
        f"(SELECT * REPLACE ({expand_template(finite_or_null('#') + ' AS #', double_columns)}) FROM {name})"
        if double_columns
        else name
    )


def numbers(
    name: str, keys: str, columns: Iterable[str], suffix: str = "", signed: bool = True
) -> str:
    """Return a subquery selecting ``keys``, plus ``columns`` cast to double and aliased with ``suffix``."""
    parse_number = number if signed else unsigned_number
    schema = {**STORED_SCHEMAS, **ARCHIVED_SCHEMAS}[name]
    select_exprs = [
        f"{parse_number(column) if schema[column] == 'string' else finite_or_null(f'{column}::DOUBLE')} AS {column}{suffix}"
        for column in columns
    ]
    return f"(SELECT {keys}, {', '.join(select_exprs)} FROM {name})"


GAMES = f"""(
    SELECT * REPLACE ({compact_date("g.game_date")} AS game_date), g.game_date AS raw_date,
           CASE WHEN h_a = 'h' THEN team ELSE oppt END AS venue,
           CASE WHEN hand = 'B' AND oppt_pitch_hand = 'L' THEN 'R'
                WHEN hand = 'B' AND oppt_pitch_hand = 'R' THEN 'L' ELSE hand END AS bat_hand
    FROM {table("player_games")} g
)"""

HITTERS = f"(SELECT * FROM {GAMES} WHERE p_h = 'H')"

GAME_LOGS = f"""(
    SELECT * REPLACE ({iso_date("d.game_date")} AS game_date), d.game_date AS raw_date
    FROM {table("fg_batters_daily")} d
)"""

ID_PAIRS = "(SELECT DISTINCT mlb_id, fg_id FROM player_link WHERE mlb_id IS NOT NULL AND fg_id IS NOT NULL)"
