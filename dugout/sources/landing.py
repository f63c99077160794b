"""Read raw downloads as a DataFrame of *pages*: ``PAGE_COLUMNS`` and the decoded ``text``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    date_format,
    decode,
    desc,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    try_url_decode,
    url_encode,
    when,
)

from dugout import workspace
from dugout.layouts import LANDED_PAGES_SCHEMA, to_ddl
from dugout.operators.rows import filter_not_null
from dugout.sources.files import (
    list_all_files,
    list_data_files,
    read_file_bytes,
    file_metadata_columns,
    readable_path,
    tasks_can_open,
)

LATIN_1 = "ISO-8859-1"

PAGE_COLUMNS = ("page_id", "table_name", "division", "run_date", "fetched_at")

# Sort keys that order pages and records by recency; greater values are newer.
PAGE_ORDER_COLUMNS = ("run_date", "fetched_at", "page_id")
RECORD_ORDER_COLUMNS = (*PAGE_ORDER_COLUMNS, "record_no")

_FETCHED_AT_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_FETCHED_AT_PATTERN = r"\A(\d{4})(\d\d)(\d\dT\d\d)(\d\d)"
_LANDING_PATH_PATTERN = (
    r"/table_name=([^/]*)/run_date=(\d{4}-\d\d-\d\d)/(-?\d+)_([\dT.]+)_([^/]*)\.page\z"
)
_CHECKSUM_FILE_PATTERN = r"/\.[^/]+\.crc\z"

_BYTES_PER_TASK = 2**25


def decode_pages(
    raw_df: DataFrame, encoding: str = LATIN_1, *extra_columns: Column
) -> DataFrame:
    """Decode downloads with a binary ``body`` into pages, appending ``extra_columns``."""
    return raw_df.select(
        *PAGE_COLUMNS, decode("body", encoding).alias("text"), *extra_columns
    )


def newest_page_first() -> list[Column]:
    """Return the sort order for records: newest page first, then ascending position within the page."""
    return [*[desc(name) for name in PAGE_ORDER_COLUMNS], asc("record_no")]


def landing_minute() -> Column:
    """Return a struct of a page's run date and fetch minute, which is non-decreasing as pages get newer."""
    return expr(
        "struct(run_date, date(fetched_at), hour(fetched_at), minute(fetched_at))"
    )


def landing_path() -> Column:
    """Build the path of a download relative to the landing folder.

    The format is ``table_name=<name>/run_date=<date>/<page_id>_<fetched_at>_<division>.page``, with the name
    and the division URL-encoded and the timestamp formatted like ``20180616T093000.000000``.
    """
    return format_string(
        "table_name=%s/run_date=%s/%d_%s_%s.page",
        url_encode("table_name"),
        date_format("run_date", "yyyy-MM-dd"),
        "page_id",
        date_format("fetched_at", _FETCHED_AT_FORMAT),
        url_encode("division"),
    )


def _parse_landing_path() -> dict[str, Column]:
    """Parse the page columns other than ``table_name`` from ``path``. Values not in ``landing_path`` format are null."""
    run_date, page_id, fetched_at, division = (
        regexp_extract("path", _LANDING_PATH_PATTERN, group) for group in (2, 3, 4, 5)
    )
    return {
        "run_date": run_date.try_cast("date"),
        "page_id": page_id.try_cast("bigint"),
        "fetched_at": regexp_replace(
            fetched_at, _FETCHED_AT_PATTERN, "$1-$2-$3:$4:"
        ).try_cast("timestamp_ntz"),
        "division": try_url_decode(division),
    }


def _list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``path``, ``size`` and ``PAGE_COLUMNS``, some of which are null if the file is not a page.

    Spark's built-in listing skips empty and hidden files, so it is only a fallback for storage that tasks cannot list.
    """
    if tasks_can_open(spark, root):
        files_df = list_all_files(spark, root).filter(
            ~col("path").rlike(_CHECKSUM_FILE_PATTERN)
        )
    else:
        files_df = spark.read.load(
            root, "binaryFile", recursiveFileLookup=True
        ).withColumnRenamed("length", "size")
    is_expected_path = regexp_replace(
        "path", _LANDING_PATH_PATTERN, ""
    ) == workspace.qualify_path(spark, root)
    table_name = when(
        is_expected_path,
        try_url_decode(regexp_extract("path", _LANDING_PATH_PATTERN, 1)),
    )
    return files_df.select("path", "size").withColumns(
        {"table_name": table_name, **_parse_landing_path()}
    )


@dataclass(frozen=True)
class LandingTable:
    """Downloads stored as rows in a Parquet file or an optionally partitioned Parquet folder."""

    spark: SparkSession
    path: str
    encoding: str = LATIN_1

    def files(self) -> DataFrame:
        """List each ``file`` and its ``stamp`` without opening any files."""
        return list_data_files(self.spark, self.path)

    def pages(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the pages in ``files`` (default: all), including each page's source ``file`` and its ``stamp``."""
        reader = self.spark.read.schema(to_ddl(LANDED_PAGES_SCHEMA))
        if files and not workspace.is_file(self.spark, self.path):
            reader = reader.option("basePath", self.path)
        paths = [self.path] if files is None else map(readable_path, files)
        return decode_pages(
            reader.parquet(*paths), self.encoding, *file_metadata_columns()
        )


@dataclass(frozen=True)
class LandingFolder:
    """Downloads stored as raw files in the ``landing_path`` layout. Each file is read in full on an executor."""

    spark: SparkSession
    path: str
    encoding: str = LATIN_1

    def files(self) -> DataFrame:
        """List each ``file`` and its ``stamp`` without opening any files."""
        return self.pages().select("file", "stamp")

    def pages(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the pages in ``files`` (default: all), including each page's source ``file`` and its ``stamp``.

        Filtering on ``table_name`` prunes the other tables' partitions. Files that do not match the layout are
        skipped; see ``find_unrecognized_files``.
        """
        if not workspace.exists(self.spark, self.path):
            raise FileNotFoundError(f"No landing folder at {self.path}")
        partition_glob = f"{self.path}/table_name=?*/run_date=????-??-??"
        paths = (
            workspace.glob(self.spark, partition_glob)
            if files is None
            else list(map(readable_path, files))
        )
        files_df = self.spark.read.load(
            paths, "binaryFile", basePath=self.path, pathGlobFilter="*.page"
        )
        # Spark cannot infer partition columns when there are no files.
        table_name = (
            col("table_name") if "table_name" in files_df.columns else lit(None)
        )
        path_columns = {
            "table_name": table_name.cast("string"),
            **_parse_landing_path(),
        }
        raw_df = filter_not_null(
            files_df.withColumns(path_columns | {"body": col("content")}), *path_columns
        )
        return decode_pages(raw_df, self.encoding, *file_metadata_columns())

    def empty_pages(self) -> DataFrame:
        """Return the zero-byte downloads, which ``pages`` skips, with the same schema as ``pages``."""
        empty_df = filter_not_null(
            _list_landing_files(self.spark, self.path).filter("size = 0"), *PAGE_COLUMNS
        )
        return empty_df.selectExpr(
            *PAGE_COLUMNS,
            "'' AS text",
            "replace(path, '%', '%25') AS file",
            "'' AS stamp",
        )


Landing = LandingTable | LandingFolder


def open_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> Landing:
    """Open the raw files in ``landing_dir`` if given, otherwise the ``landed_pages`` table in ``data_dir``."""
    return (
        LandingFolder(spark, landing_dir)
        if landing_dir
        else LandingTable(spark, f"{data_dir}/landed_pages.parquet")
    )


def read_pages(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read all pages from the location that ``open_landing`` selects."""
    if landing_dir:
        return read_landing_folder(spark, landing_dir)
    return open_landing(spark, data_dir).pages().drop("file", "stamp")


def read_landing_folder(
    spark: SparkSession, root: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read all pages of a ``LandingFolder``. Filtering on ``table_name`` prunes the other tables' partitions.

    Executors list the files into a staged table and then read the files from that listing. Spark's built-in reader
    collects an entry for every file on the driver, so it is only a fallback for storage that tasks cannot list.
    """
    if not tasks_can_open(spark, root) or not workspace.exists(spark, root):
        return LandingFolder(spark, root, encoding).pages().drop("file", "stamp")
    page_files_df = filter_not_null(
        _list_landing_files(spark, root), *PAGE_COLUMNS
    ).filter("size > 0 AND table_name != ''")
    staged_df = workspace.stage(page_files_df, partition_by=["table_name"])
    (total_bytes,) = staged_df.selectExpr("coalesce(sum(size), 0)").first()
    repartitioned_df = staged_df.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK + 1),
        "path",
    )
    return decode_pages(
        repartitioned_df.withColumn("body", read_file_bytes(col("path"))), encoding
    )


def find_unrecognized_files(
    spark: SparkSession, root: str, tables: Iterable[str]
) -> DataFrame:
    """Return the ``path`` of each landing file that is not a page of one of ``tables``, without opening any files."""
    is_unparsable = expr(" OR ".join(f"{name} IS NULL" for name in PAGE_COLUMNS))
    return (
        _list_landing_files(spark, root)
        .filter(is_unparsable | ~col("table_name").isin(list(tables)))
        .select("path")
    )


def filter_new_pages(pages: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the pages whose ``page_id`` is not in ``processed_df``.

    Anti-joining on ids first avoids shuffling the bodies of processed pages, and lets the scan skip the older ones.
    """
    new_ids_df = workspace.stage(
        pages.select("page_id", "fetched_at").join(processed_df, "page_id", "left_anti")
    )
    (min_fetched_at,) = new_ids_df.selectExpr("string(min(fetched_at))").first()
    recent_df = pages.filter(
        col("fetched_at") >= lit(min_fetched_at).cast("timestamp_ntz")
    )
    return recent_df.join(new_ids_df, "page_id", "left_semi")
