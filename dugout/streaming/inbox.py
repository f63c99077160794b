"""Streaming sources over an *inbox*: one directory per table, into which fully written Parquet files are moved."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dugout.layouts import LANDED_PAGES_SCHEMA, STORED_SCHEMAS, ColumnTypes, to_ddl
from dugout.operators.casting import nullify_non_finite
from dugout.sources.landing import LATIN_1, decode_pages


@dataclass(frozen=True)
class Inbox:
    """Stream reader for ``<root>/<table>`` directories. ``files_per_batch`` optionally limits files per trigger."""

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def _stream(self, name: str, schema: ColumnTypes) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.root}/{name}")

    def games(self) -> DataFrame:
        """Return a stream of game feed rows."""
        return nullify_non_finite(
            self._stream("player_games", STORED_SCHEMAS["player_games"])
        )

    def logs(self) -> DataFrame:
        """Return a stream of batter game logs."""
        return nullify_non_finite(
            self._stream("fg_batters_daily", STORED_SCHEMAS["fg_batters_daily"])
        )

    def pages(self, encoding: str = LATIN_1) -> DataFrame:
        """Return a stream of downloaded pages, decoded with ``encoding``."""
        return decode_pages(self._stream("landed_pages", LANDED_PAGES_SCHEMA), encoding)
