"""Delimited formats with a header line and one record per line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from dugout.functions.baseball import classify_position
from dugout.functions.core import let
from dugout.functions.text import (
    content_lines,
    extract_between,
    escape_regex,
    replace_literals,
)
from dugout.layouts import ColumnTypes
from dugout.sources.formats.base import PageFormat

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_NEXT_CSV_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'

# Fast path: most lines have no comma or quote inside a field and can be split in half the time.
_PLAIN_CSV_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_PLAIN_CSV_LINE = rf"\A{_PLAIN_CSV_FIELD}(?:,{_PLAIN_CSV_FIELD})*+\z"


class _LineFormat(PageFormat):
    """Base class for line-based formats. Header names are ignored, but the header's field count is validated."""

    def page_fault(self, parts: Column, num_columns: Column) -> Column:
        header = get(parts, 0)
        header_error = let(
            self.fields(header), lambda fields: self.record_fault(fields, num_columns)
        )
        return coalesce(
            super().page_fault(parts, num_columns),
            when(header.isNull(), "no header"),
            concat(lit("header: "), header_error),
        )


@dataclass(frozen=True)
class QuotedCsv(_LineFormat):
    """Comma-separated lines with optionally double-quoted fields. Embedded quotes are escaped by doubling."""

    def parts(self, text: Column) -> Column:
        return content_lines(text)

    def fields(self, record: Column) -> Column:
        raw_fields = regexp_extract_all(
            concat(record, lit(",")), lit(_NEXT_CSV_FIELD), 1
        )
        unescaped_fields = transform(
            raw_fields, lambda field: replace_literals(field, {'""': '"'})
        )
        plain_fields = split(replace_literals(record, {'"': ""}), ",")
        return when(record.rlike(_PLAIN_CSV_LINE), plain_fields).when(
            record.rlike(_CSV_LINE), unescaped_fields
        )


@dataclass(frozen=True, kw_only=True)
class _UnquotedFormat(_LineFormat):
    """Delimited lines with no quoting and an optional trailing separator."""

    separator: str

    def fields(self, record: Column) -> Column:
        # Escape each character individually so Java can use its non-regex fast path for single-character separators.
        return split(
            record, "".join(c if c.isalnum() else "\\" + c for c in self.separator)
        )

    def record_fault(self, fields: Column, num_columns: Column) -> Column:
        has_trailing_separator = (size(fields) == num_columns + 1) & (
            get(fields, num_columns) == ""
        )
        return when(~has_trailing_separator, super().record_fault(fields, num_columns))


@dataclass(frozen=True, kw_only=True)
class FooterFeed(_UnquotedFormat):
    """Delimited text that ends at the first line starting with ``footer``, if there is one."""

    footer: str
    date_style = "compact"

    def parts(self, text: Column) -> Column:
        before_footer = split(text, rf"(?<![^\n]){escape_regex(self.footer)}", 2)[0]
        return content_lines(before_footer)


@dataclass(frozen=True, kw_only=True)
class EmbeddedDelimited(_UnquotedFormat):
    """Delimited lines between two markers in a larger page. ``repairs`` are (old, new) literal replacements."""

    start: str
    end: str
    repairs: tuple[tuple[str, str], ...] = ()

    def parts(self, text: Column) -> Column:
        return content_lines(
            replace_literals(
                extract_between(text, self.start, self.end), dict(self.repairs)
            )
        )


@dataclass(frozen=True, kw_only=True)
class SalaryPage(EmbeddedDelimited):
    """A fantasy site's salary list. Position numbers are mapped to ``p`` (pitcher) or ``h`` (hitter)."""

    # Markers that enclose the list. Rows for players without results contain an extra separator.
    separator: str = ";"
    start: str = "semicolons(;)</P><hr><P>"
    end: str = "<hr><center>Statistical"
    repairs: tuple[tuple[str, str], ...] = ((";;;;;", ";;;;"),)

    def rows(
        self, records_df: DataFrame, schema: ColumnTypes, columns: Sequence[str]
    ) -> DataFrame:
        parsed_df = super().rows(records_df, schema, columns)
        return (
            parsed_df.withColumn("p_h", classify_position("p_h"))
            if "p_h" in columns
            else parsed_df
        )
