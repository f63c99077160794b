"""Base interface for validating pages, splitting them into records and parsing typed columns."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, size, when

from dugout.functions.dates import DateStyle
from dugout.layouts import ColumnTypes
from dugout.operators.casting import parse_columns
from dugout.operators.columns import with_expressions


def fields_to_columns(
    records_df: DataFrame,
    names: Iterable[str],
    selected_names: Iterable[str] | None = None,
) -> DataFrame:
    """Expand the ``fields`` array into string columns ``names`` by position, limited to ``selected_names`` if given."""
    positions = {name: index for index, name in enumerate(names)}
    field_exprs = {
        name: f"get(fields, {positions[name]})"
        for name in (positions if selected_names is None else selected_names)
    }
    return with_expressions(records_df, field_exprs).drop("fields")


class PageFormat(ABC):
    """A page parser built from Spark expressions. The ``*_fault`` methods return an error message, or null if valid."""

    date_style: ClassVar[DateStyle] = "iso"

    @abstractmethod
    def parts(self, text: Column) -> Column:
        """Split a page into a string array of its header or preamble, then its records. Null if it has no table."""

    @abstractmethod
    def fields(self, record: Column) -> Column:
        """Split a record into a string array of fields. Null if it cannot be parsed."""

    def page_fault(self, parts: Column, num_columns: Column) -> Column:
        """Return the validation error for a page of a table with ``num_columns`` columns, or null if valid."""
        return when(parts.isNull(), "the embedded table is missing or invalid")

    def record_fault(self, fields: Column, num_columns: Column) -> Column:
        """Return the validation error for a record of a table with ``num_columns`` columns, or null if valid."""
        num_fields = size(fields)
        return when(fields.isNull(), "malformed fields").when(
            num_fields != num_columns,
            format_string("%d fields instead of %d", num_fields, num_columns),
        )

    def rows(
        self, records_df: DataFrame, schema: ColumnTypes, columns: Sequence[str]
    ) -> DataFrame:
        """Add at least the requested ``columns`` to valid records, cast to their types in ``schema``."""
        column_types = {name: schema[name] for name in columns}
        return parse_columns(
            fields_to_columns(records_df, schema, columns),
            column_types,
            self.date_style,
        )
