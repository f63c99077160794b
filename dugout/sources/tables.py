"""Readers for the season's stored tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from dugout.layouts import ARCHIVED_SCHEMAS, STORED_SCHEMAS, to_ddl
from dugout.operators.casting import nullify_non_finite
from dugout.operators.columns import union_tagged
from dugout.sources.registry import BATTER_SPLITS, PITCHER_SPLITS

Tables = Mapping[str, DataFrame]

# Stored tables built as the union of several downloaded tables.
SPLIT_TABLE_GROUPS = {
    "fg_batter_splits": BATTER_SPLITS,
    "fg_pitcher_splits": PITCHER_SPLITS,
}


def union_split_tables(tables: Tables) -> dict[str, DataFrame]:
    """Union each fully available group in ``SPLIT_TABLE_GROUPS``, setting ``split`` to the source table's suffix."""
    return {
        target_name: union_tagged(
            {name.rsplit("_", 1)[-1]: tables[name] for name in source_names}, "split"
        )
        for target_name, source_names in SPLIT_TABLE_GROUPS.items()
        if all(name in tables for name in source_names)
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, replacing NaN and infinite values with null."""
    schema = ChainMap(STORED_SCHEMAS, ARCHIVED_SCHEMAS)[name]
    return nullify_non_finite(
        spark.read.schema(to_ddl(schema)).parquet(f"{data_dir}/{name}.parquet")
    )


class StoredTables(Tables):
    """Lazy mapping of names to the tables in a data directory. A table need not exist until it is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(STORED_SCHEMAS)

    def __len__(self) -> int:
        return len(STORED_SCHEMAS)

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return a view of this mapping with the given tables overridden."""
        return ChainMap(tables, self)
