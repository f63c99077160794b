"""Find stored files that are no longer needed by any reader or later run.

Age-based retention does not work here: a history's oldest commit is as live as its newest, and a merged table keeps
a file until one of its rows changes. Instead, each table type is checked with the same rule that its readers follow,
using a listing of the store and its pointers and manifests. Files that match no rule are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, lit

from dugout import workspace
from dugout.operators.columns import aggregate_by, union_all, with_expressions
from dugout.operators.joins import allow_skew_split
from dugout.operators.rows import filter_not_null
from dugout.sources.commits import FULL_SNAPSHOT_MARKER
from dugout.sources.files import list_all_files, read_file_text
from dugout.sources.history import LEDGER, REJECTS
from dugout.sources.merged_table import MANIFEST_SCHEMA, MANIFESTS, ROWS
from dugout.sources.storage import POINTER, VERSIONS

SUPERSEDED = "superseded"
UNFINISHED = "unfinished"


def _extract_from_name(pattern: str) -> str:
    return f"nullif(regexp_extract(name, r'{pattern}'), '')"


def _add_path_metadata(files: DataFrame, root: str) -> DataFrame:
    """Add metadata columns parsed from each file's path. A checksum file takes the ``name`` of the file it verifies."""
    relative_path = f"substring(path, {len(root) + 1})"
    named_df = files.selectExpr(
        "*", rf"regexp_replace({relative_path}, r'/\.([^/]+)\.crc\z', '/$1') AS name"
    )
    commit_pattern = rf"/commit=(\d+)/(?:{VERSIONS}/|{FULL_SNAPSHOT_MARKER}\z)"
    metadata_exprs = {
        "target": _extract_from_name(r"\A/([^/]+)"),
        "folder": _extract_from_name(rf"\A(.*?/){VERSIONS}/\d+/"),
        "version": "bigint(" + _extract_from_name(rf"/{VERSIONS}/(\d+)/") + ")",
        "is_marker": rf"name RLIKE r'/{VERSIONS}/\d+/_SUCCESS\z' AND NOT endswith(path, '.crc')",
        "commits": _extract_from_name(rf"\A(.*/){commit_pattern[1:]}"),
        "commit": f"bigint({_extract_from_name(commit_pattern)})",
        "manifest": "bigint("
        + _extract_from_name(rf"/{MANIFESTS}/(\d+)\.json\z")
        + ")",
        "parent": _extract_from_name(
            rf"\A(.*/)(?:[^/]+{commit_pattern}|{MANIFESTS}/\d+\.json\z)"
        ),
    }
    return with_expressions(named_df, metadata_exprs)


def _read_matching_files(files: DataFrame, condition: str) -> DataFrame:
    return (
        files.filter(condition)
        .filter("NOT endswith(path, '.crc')")
        .withColumn("content", read_file_text(col("path")))
    )


def _find_orphaned_temp_files(files: DataFrame) -> DataFrame:
    """Find temporary files that a killed run wrote but never published."""
    return files.filter(col("name").rlike(workspace.DRAFT_PATTERN)).withColumn(
        "reason", lit(UNFINISHED)
    )


def _find_stale_versions(files: DataFrame) -> DataFrame:
    """Find the files of all versions except the latest completed one and the one that external tools are pointed to."""
    completed_df = files.filter("is_marker").select("folder", "version")
    pointers_df = _read_matching_files(
        files, f"endswith(name, '/{POINTER}')"
    ).selectExpr(
        f"left(name, length(name) - {len(POINTER)}) AS folder",
        r"try_cast(regexp_substr(content, r'\d+') AS bigint)",
    )
    live_versions_df = aggregate_by(
        completed_df, ["folder"], version="max(version)"
    ).union(pointers_df)
    stale_df = filter_not_null(files, "version").join(
        live_versions_df, ["folder", "version"], "left_anti"
    )
    labeled_df = stale_df.join(
        completed_df.withColumn("reason", lit(SUPERSEDED)),
        ["folder", "version"],
        "left",
    )
    return labeled_df.fillna(UNFINISHED, ["reason"])


def _find_obsolete_merge_files(files: DataFrame) -> DataFrame:
    """Find a merged table's old manifests, data files not in its latest manifest, and output of interrupted merges."""
    latest_numbers_df = aggregate_by(
        filter_not_null(files, "manifest"), ["parent"], manifest="max(manifest)"
    )
    manifests_df = _read_matching_files(
        files.join(latest_numbers_df, ["parent", "manifest"]), "true"
    ).select(
        "parent",
        col("manifest").alias("last"),
        inline(array(from_json("content", MANIFEST_SCHEMA))),
    )
    live_files_df = manifests_df.selectExpr(
        f"explode(transform(files, file -> parent || '{ROWS}/' || file.path)) AS name"
    )
    reason = f"""
        CASE WHEN manifest < last THEN '{SUPERSEDED}'
             WHEN NOT array_contains(merges, commit) THEN '{UNFINISHED}'
             WHEN commits = parent || '{ROWS}/' AND endswith(name, '.parquet') THEN '{SUPERSEDED}' END
    """
    table_files_df = files.join(
        filter_not_null(manifests_df, "merges", "files").drop("files"), "parent"
    )
    return filter_not_null(
        table_files_df.join(live_files_df, "name", "left_anti").withColumn(
            "reason", expr(reason)
        ),
        "reason",
    )


def _find_compacted_commits(files: DataFrame) -> DataFrame:
    """Find the commits preceding a full snapshot, once a later commit shows that the snapshot will not be replayed."""
    cutoffs_df = aggregate_by(
        filter_not_null(files, "commit"),
        ["commits"],
        wholes=f"collect_set(commit) FILTER (WHERE endswith(path, '/{FULL_SNAPSHOT_MARKER}'))",
        last="max(commit) FILTER (WHERE is_marker)",
    ).selectExpr(
        "commits", "array_max(filter(wholes, whole -> whole < last)) AS first_needed"
    )
    compacted_df = files.join(allow_skew_split(cutoffs_df), "commits").filter(
        "commit < first_needed"
    )
    return compacted_df.withColumn("reason", lit(SUPERSEDED))


def _find_orphaned_ledgers(files: DataFrame) -> DataFrame:
    """Find a history's ledger and rejects files from loads that committed no table."""
    is_ledger_or_rejects = expr(
        f"commits IN (parent || '{LEDGER}/', parent || '{REJECTS}/')"
    )
    history_roots_df = (
        files.filter(f"commits = parent || '{LEDGER}/'").select("parent").distinct()
    )
    orphaned_df = files.filter(is_ledger_or_rejects).join(
        files.filter(col("is_marker") & ~is_ledger_or_rejects),
        ["parent", "commit"],
        "left_anti",
    )
    return orphaned_df.join(allow_skew_split(history_roots_df), "parent").withColumn(
        "reason", lit(UNFINISHED)
    )


def find_obsolete_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the ``target``, ``path``, ``size``, ``modified`` time and ``reason`` of each deletable file in a store.

    A target is a top-level folder of the store. The reason is ``superseded`` or ``unfinished``; files of a write
    that is still in progress are also reported as unfinished. The store is not modified.
    """
    files = workspace.stage(
        _add_path_metadata(
            list_all_files(spark, store_path), workspace.qualify_path(spark, store_path)
        )
    )
    columns = ["target", "path", "size", "modified"]
    rules = (
        _find_orphaned_temp_files,
        _find_stale_versions,
        _find_obsolete_merge_files,
        _find_compacted_commits,
        _find_orphaned_ledgers,
    )
    return aggregate_by(
        union_all(rule(files).select(*columns, "reason") for rule in rules),
        columns,
        reason="max(reason)",
    )
