"""Corpus readers, and the two projections of a corpus that the operators take as input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    to_json,
    xxhash64,
)

from dugout.functions.core import quoted


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``, with ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from ``data_dir``, with ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table from ``data_dir``, with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, followed by ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
        *extra_cols,
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct so that its column names cannot collide with intermediate columns.

    ``tie`` is a deterministic tiebreaker for rows with the same id and text, so task retries pick the same row.
    """
    non_text_cols = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select(
        struct("*").alias("row"), xxhash64(to_json(struct(*non_text_cols))).alias("tie")
    )


def row_key() -> Column:
    """Build a short string key from the id and text hash of a row produced by ``wrap_rows``."""
    return concat_ws(":", "row.doc_id", xxhash64(null_to_empty("row.text")))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
