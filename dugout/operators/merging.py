"""Upsert versioned rows into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.rows import filter_not_null
from dugout.workspace import stage


def replace_groups(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert by key: replace all of a key's stored rows with its latest incoming rows, unless the stored are newer.

    Both tables have the ``version`` columns, which are compared in order; a stored null is older than any
    value. The merge is therefore idempotent, and batches can be applied in any order with the same result.
    Incoming rows with a null key are ignored. The ``action`` column is ``inserted``, ``updated`` or ``kept``.

    Changes are detected from keys and versions alone. The change set is staged so that, when small, it is
    broadcast to the stored table and the wide rows are not shuffled.
    """
    keys = list(keys)
    version_struct = f"struct({', '.join(map(quoted, version))})"
    key_versions = union_all(
        [
            filter_not_null(incoming, *keys).selectExpr(
                *map(quoted, keys), f"{version_struct} AS _offered"
            ),
            filter_not_null(stored, *keys).selectExpr(
                *map(quoted, keys), f"{version_struct} AS _held"
            ),
        ]
    )
    changes = stage(
        aggregate_by(key_versions, keys, _offered="max(_offered)", _held="max(_held)")
        .filter("_offered IS NOT NULL AND (_held IS NULL OR _held <= _offered)")
        .selectExpr(
            *map(quoted, keys),
            "_offered",
            "if(_held IS NULL, 'inserted', 'updated') AS action",
        )
    )
    unchanged = stored.join(changes, keys, "left_anti").selectExpr(
        "*", "'kept' AS action"
    )
    upserts = (
        incoming.join(changes, keys)
        .filter(f"{version_struct} = _offered")
        .drop("_offered")
    )
    return union_all([unchanged, upserts]).selectExpr(
        *map(quoted, stored.columns), "action"
    )
