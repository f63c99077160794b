"""Formats whose records are the objects of a JSON array embedded in a web page."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get_json_object,
    lit,
    map_values,
    transform,
    when,
)

from dugout.functions.core import let
from dugout.functions.text import (
    extract_between,
    extract_first_match,
    replace_literals,
    trim,
)
from dugout.layouts import ColumnTypes
from dugout.operators.casting import parse_columns
from dugout.operators.columns import with_run_date
from dugout.sources.formats.base import PageFormat, fields_to_columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_OBJECT = rf"\A\{{(?:{_JSON_STRING}|null|[-+\d.eE:,\s]++)*+\}}\z"


def _split_json_array(array_text: Column) -> Column:
    """Return an empty preamble followed by each object's JSON. Null unless the input is a single array of objects."""
    # from_json stops after the first value, so append a sentinel key to detect trailing content.
    document = concat(lit('{"items":'), array_text, lit(',"closed":true}'))
    parsed = from_json(
        document, "items array<string>, closed boolean", _STRICT_JSON_OPTIONS
    )

    def extract_valid_items(wrapper: Column) -> Column:
        items = wrapper["items"]
        all_objects = forall(items, lambda item: item.startswith("{"))
        return when(wrapper["closed"] & all_objects, array_prepend(items, ""))

    return let(parsed, extract_valid_items)


@dataclass(frozen=True)
class ScriptJson(PageFormat):
    """A JSON array assigned to a JavaScript variable. Values map to columns by position, and keys are ignored."""

    variable: str

    def parts(self, text: Column) -> Column:
        return _split_json_array(
            concat(extract_between(text, f"var {self.variable} = ", "}];"), lit("}]"))
        )

    def fields(self, record: Column) -> Column:
        values = map_values(from_json(record, "map<string,string>"))
        without_percent_signs = transform(
            values, lambda value: replace_literals(value, {"%": ""})
        )
        return when(record.rlike(_FLAT_OBJECT), without_percent_signs)


@dataclass(frozen=True)
class OddsPage(PageFormat):
    """A schedule page with one JSON object per team and game. The array spans the first ``[`` to the last ``]``."""

    # The provider's JSON keys. The run line key usually has a trailing colon.
    _KEYS = (
        "team",
        "opponent",
        "line:",
        "line",
        "moneyline",
        "overunder",
        "projected",
        "projectedchange",
    )
    _NUMBERS = (
        "line",
        "moneyline",
        "over_under",
        "projected_runs",
        "projected_runs_change",
    )

    def parts(self, text: Column) -> Column:
        return _split_json_array(extract_first_match(text, r"(?s)\A[^\[]*+(\[.*\])"))

    def fields(self, record: Column) -> Column:
        def extract_fields(odds: Column) -> Column:
            return array(
                trim(odds["team"]),
                trim(extract_first_match(odds["opponent"], "(?s) (.*)")),
                coalesce(odds["line:"], odds["line"]),
                odds["moneyline"],
                odds["overunder"],
                odds["projected"],
                get_json_object(odds["projectedchange"], "$.value"),
            )

        return let(
            from_json(record, ", ".join(f"`{key}` string" for key in self._KEYS)),
            extract_fields,
        )

    def record_fault(self, fields: Column, num_columns: Column) -> Column:
        return when(coalesce(fields[0], lit("")) == "", "no team")

    def rows(
        self, records_df: DataFrame, schema: ColumnTypes, columns: Sequence[str]
    ) -> DataFrame:
        raw_df = fields_to_columns(records_df, ["team", "oppo", *self._NUMBERS])
        parsed_df = parse_columns(
            raw_df, {name: schema[name] for name in self._NUMBERS if name in columns}
        )
        return with_run_date(parsed_df, col("run_date"))
