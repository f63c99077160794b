"""Helpers that render synthetic provider pages from rows for the tests."""

import json
from collections.abc import Mapping

from dugout.layouts import GAME_FEED_SCHEMA
from dugout.sources.registry import SOURCES


def feed_text(*rows: Mapping) -> str:
    lines = [
        ":".join(str(row.get(name, "")) for name in GAME_FEED_SCHEMA) + ":"
        for row in rows
    ]
    return "\n".join([":".join(GAME_FEED_SCHEMA), *lines, "*-ADI: notes"])


def export_text(table: str, *rows: Mapping) -> str:
    schema = SOURCES[table].layout
    return "\n".join(
        [
            ",".join(schema),
            *[",".join(f'"{row.get(name, "")}"' for name in schema) for row in rows],
        ]
    )


def odds_text(*projections: float, team: str = "AAA") -> str:
    return json.dumps(
        [
            {"team": team, "opponent": "vs. BBB", "projected": runs}
            for runs in projections
        ]
    )


def forecast_block(
    team: str,
    game_time: str,
    wind_dir: str | None = "n",
    note: str = "",
    coldest: int = 70,
) -> str:
    """Render one game's forecast HTML with slots from 4 PM to 12 PM, or only its header if ``wind_dir`` is None."""
    header = f'<a href="#" target="_blank" class="weather">Visitors at {team} \x96 {game_time} - Park</a>{note}\n'
    if wind_dir is None:
        return header
    formatters = {
        "Time:": lambda slot: f"{4 + slot} PM",
        "Temp:": lambda slot: f"{coldest + slot}&deg;",
        "Humidity:": lambda slot: f"{40 + slot}%",
        "Feels like:": lambda slot: f"{60 + slot}&deg;",
        "Condition:": lambda slot: " Clear ",
        "Precip%:": lambda slot: f"{10 + slot}%",
        "Wind:": lambda slot: "5 mph",
    }
    summary = f'<td>Wind: <br>Avg 12 mph<br></td><td><img src="/weather/wind/10/{wind_dir}.gif"></td>\n'
    rows = [
        f"<tr><td>{label}</td>"
        + "".join(f'<td class="slot">{formatter(slot)}</td>' for slot in range(9))
        + "</tr>\n"
        for label, formatter in formatters.items()
    ]
    return header + summary + "".join(rows)
