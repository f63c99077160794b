"""Parsers for the six formats in which providers deliver their tables."""

from dugout.sources.formats.base import PageFormat
from dugout.sources.formats.delimited import (
    EmbeddedDelimited,
    FooterFeed,
    QuotedCsv,
    SalaryPage,
)
from dugout.sources.formats.embedded_json import OddsPage, ScriptJson
from dugout.sources.formats.forecast import ForecastPage

__all__ = [
    "EmbeddedDelimited",
    "FooterFeed",
    "ForecastPage",
    "OddsPage",
    "PageFormat",
    "QuotedCsv",
    "SalaryPage",
    "ScriptJson",
]
