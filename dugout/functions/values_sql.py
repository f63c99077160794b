"""The value rules as DuckDB SQL, for the statements that cross-check the jobs."""

from collections.abc import Iterable

_NUMBER_PATTERN = r"^[^0-9.+-]*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)[^0-9.]*$"


def expand_template(template: str, names: Iterable[str]) -> str:
    """A comma-separated list with ``template`` once per name, where ``#`` stands for the name."""
    return ", ".join(template.replace("#", str(name)) for name in names)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    return finite_or_null(
        f"try_cast(regexp_extract(regexp_replace({text}, '[$,]', '', 'g'), '{_NUMBER_PATTERN}', 1) AS DOUBLE)"
    )


def unsigned_number(text: str) -> str:
    return finite_or_null(
        f"try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"
    )


def whole(text: str) -> str:
    return f"list_transform([{number(text)}], lambda n: CASE WHEN n = floor(n) THEN try_cast(n AS BIGINT) END)[1]"


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ('', 'null', 'N/A', 'NaN') THEN {text} END"


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def iso_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({text} AS DATE) END"


def compact_date(value: str) -> str:
    text = f"{value}::VARCHAR"
    return rf"CASE WHEN regexp_full_match({text}, '\d{{8}}') THEN try_strptime({text}, '%Y%m%d')::DATE END"


def wind(direction: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({direction}, 'Out to [LCR]F') THEN 1
             WHEN regexp_full_match({direction}, 'In from [LCR]F') THEN -1 ELSE 0 END"""


def to_first_last_name(name: str) -> str:
    return rf"regexp_replace({name}, '(?s)^([^,]*),\s*(.*)$', '\2 \1')"
