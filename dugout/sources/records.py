"""Parse pages into typed rows in three steps, none of which requires a shuffle.

1. ``validate_pages`` splits each page into ``parts`` and sets ``fault`` on invalid pages.
2. ``split_records`` produces one row per record, with its ``fields`` and, if it is invalid, a ``reason``.
3. ``cast_valid_records`` casts the fields of the valid records to a table's schema.

The first two handle any mix of formats in one scan, and all three support streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from dugout.functions.core import text_literal
from dugout.layouts import ColumnTypes
from dugout.operators.columns import evaluate_once, project_columns, with_expressions
from dugout.sources.formats import PageFormat
from dugout.sources.landing import PAGE_COLUMNS
from dugout.sources.registry import Source, Sources
from dugout.workspace import stage_with_small_splits

RECORD_COLUMNS = (*PAGE_COLUMNS, "record_no")
IS_VALID_RECORD = "record_no > 0 AND reason IS NULL"
PAGE_STATUS_EXPR = "if(reason IS NULL, 'sound', 'broken') AS status"

# Leading columns that trace each stored row back to its source page and position.
LINEAGE_LAYOUT: ColumnTypes = {
    "page_id": "bigint",
    "run_date": "date",
    "record_no": "int",
}

REJECT_LAYOUT: ColumnTypes = {
    "page_id": "bigint",
    "record_no": "int",
    "table_name": "string",
    "division": "string",
    "run_date": "date",
    "level": "string",
    "reason": "string",
    "text": "string",
}

_UNKNOWN_TABLE_REASON = "unknown table"


def _table_name_in(table_names: Sequence[str]) -> Column:
    return expr(f"table_name IN ({', '.join(map(text_literal, table_names))})")


class _FormatExpressions(NamedTuple):
    """A format's parsing and validation expressions over the columns ``text``, ``parts``, ``fields`` and ``width``."""

    parts: Column
    page_fault: Column
    fields: Column
    record_fault: Column


@cache
def _get_format_expressions(form: PageFormat) -> _FormatExpressions:
    """Build a format's expressions. Cached because this takes hundreds of JVM calls."""
    text, parts, fields, width = map(col, ("text", "parts", "fields", "width"))
    return _FormatExpressions(
        form.parts(text),
        form.page_fault(parts, width),
        form.fields(text),
        form.record_fault(fields, width),
    )


def _dispatch_by_format(
    sources: Sources, get_expr: Callable[[_FormatExpressions], Column]
) -> Column:
    """Evaluate the selected expression using the format of each row's table; null for tables not in ``sources``."""
    tables_by_format = defaultdict(list)
    for name, source in sources.items():
        tables_by_format[source.format].append(name)
    return coalesce(
        *[
            when(_table_name_in(names), get_expr(_get_format_expressions(form)))
            for form, names in tables_by_format.items()
        ]
    )


def _width(sources: Sources) -> str:
    when_clauses = [
        f"WHEN {text_literal(name)} THEN {len(source.layout)}"
        for name, source in sources.items()
    ]
    return f"CASE table_name {' '.join(when_clauses)} END AS width"


def filter_pages_by_source(pages: DataFrame, sources: Sources) -> DataFrame:
    """Return the pages of the tables in ``sources``."""
    return pages.filter(_table_name_in(list(sources)))


def validate_pages(
    pages: DataFrame, sources: Sources, *extra_columns: str
) -> DataFrame:
    """Replace each page's text with ``parts`` and ``fault``, retaining ``extra_columns``.

    A valid page has a null fault, and its parts are its header followed by its records. An invalid page, or
    a page of a table not in ``sources``, has its full text as its only part.
    """
    split_df = evaluate_once(
        pages.selectExpr("*", _width(sources)),
        parts=_dispatch_by_format(sources, lambda exprs: exprs.parts),
    )
    precheck_expr = f"CASE WHEN width IS NULL THEN '{_UNKNOWN_TABLE_REASON}' WHEN text IS NULL OR text = '' THEN 'empty page' END"
    fault = coalesce(
        expr(precheck_expr),
        _dispatch_by_format(sources, lambda exprs: exprs.page_fault),
    )
    return evaluate_once(split_df, fault=fault).selectExpr(
        *PAGE_COLUMNS,
        "if(fault IS NULL, parts, array(text)) AS parts",
        "fault",
        *extra_columns,
    )


def split_records(validated_pages: DataFrame, sources: Sources) -> DataFrame:
    """Explode validated pages into one row per record: ``RECORD_COLUMNS``, ``text``, ``fields`` and ``reason``.

    Every page also produces a row with ``record_no`` 0, whose ``reason`` is the page's ``fault``.
    """
    records = validated_pages.selectExpr(
        *PAGE_COLUMNS,
        "fault",
        _width(sources),
        "posexplode(parts) AS (record_no, text)",
    )
    is_record = expr("record_no > 0")
    split_df = evaluate_once(
        records,
        fields=when(
            is_record, _dispatch_by_format(sources, lambda exprs: exprs.fields)
        ),
    )
    reason = when(
        is_record, _dispatch_by_format(sources, lambda exprs: exprs.record_fault)
    ).otherwise(col("fault"))
    return split_df.withColumn("reason", reason).drop("fault", "width")


def cast_valid_records(
    records: DataFrame, source: Source, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast one source's valid records to its schema, returning ``RECORD_COLUMNS`` and ``columns`` (default: all)."""
    columns = list(source.layout if columns is None else columns)
    valid_df = project_columns(
        records.filter(IS_VALID_RECORD), [*RECORD_COLUMNS, "fields"]
    )
    return project_columns(
        source.format.rows(valid_df, source.layout, columns),
        [*RECORD_COLUMNS, *columns],
    )


def cast_and_validate_keys(
    records: DataFrame, source: Source, keys: Sequence[str]
) -> DataFrame:
    """Cast all records to the source's schema, and mark those with a null in any of ``keys`` as invalid.

    Only for formats whose fields map to columns by position.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    reason = (
        f"if({IS_VALID_RECORD} AND ({has_null_key}), 'no {' or '.join(keys)}', reason)"
    )
    return with_expressions(
        source.format.rows(records, source.layout, list(source.layout)),
        {"reason": reason},
    )


def rejects(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected rows with their text and ``extra_columns``. ``level`` is ``table``, ``page`` or ``record``."""
    level = f"CASE WHEN record_no > 0 THEN 'record' WHEN reason = '{_UNKNOWN_TABLE_REASON}' THEN 'table' ELSE 'page' END"
    rejected_df = records.filter("reason IS NOT NULL").selectExpr(
        "*", f"{level} AS level"
    )
    return project_columns(rejected_df, [*REJECT_LAYOUT, *extra_columns])


def clear_valid_record_text(records: DataFrame) -> DataFrame:
    """Keep the raw text only for rejected rows, which halves the size of stored records."""
    return with_expressions(records, {"text": "if(reason IS NULL, NULL, text)"})


def stage_by_table(records: DataFrame) -> DataFrame:
    """Stage records partitioned by table, so that writing twenty tables scans the pages only once."""
    return stage_with_small_splits(
        clear_valid_record_text(records), partition_by=["table_name"]
    )


def stored_rows(records: DataFrame, table_name: str, source: Source) -> DataFrame:
    """Return one table's valid records in their storage schema: ``LINEAGE_LAYOUT``, then the source's columns."""
    typed_df = cast_valid_records(records.filter(_table_name_in([table_name])), source)
    return typed_df.drop(
        *[column for column in RECORD_COLUMNS if column not in LINEAGE_LAYOUT]
    )


def read_records(pages: DataFrame, sources: Sources) -> DataFrame:
    """Validate the pages of the tables in ``sources`` and split them into records."""
    return split_records(
        validate_pages(filter_pages_by_source(pages, sources), sources), sources
    )


def parse_pages(
    pages: DataFrame, sources: Sources, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse pages into typed rows for one table, or for several tables that share a ``Source``."""
    source, *other_sources = sources.values()
    if any(other is not source for other in other_sources):
        raise ValueError(f"Tables differ in format or layout: {', '.join(sources)}")
    return cast_valid_records(read_records(pages, sources), source, columns)
