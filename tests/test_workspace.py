"""Test retention and cleanup of staged tables in the shared workspace directory."""

import pytest

from dugout import workspace
from tests.support import assert_rows_equal


def is_stored(df) -> bool:
    return all(workspace.exists(df.sparkSession, path) for path in df.inputFiles())


def test_scratch_context_deletes_only_tables_staged_within_it(spark):
    before_df = workspace.stage(spark.range(1))
    with workspace.scratch(spark):
        outer_df = workspace.stage(before_df)
        with pytest.raises(ZeroDivisionError), workspace.scratch(spark):
            inner_df = workspace.stage_with_small_splits(outer_df)
            raise ZeroDivisionError
        after_inner_df = workspace.stage(outer_df)
        assert [is_stored(df) for df in (outer_df, inner_df, after_inner_df)] == [
            True,
            False,
            True,
        ]
    after_outer_df = workspace.stage(before_df)
    assert [
        is_stored(df) for df in (before_df, outer_df, after_inner_df, after_outer_df)
    ] == [True, False, False, True]


def test_staged_steps_retain_only_input_and_latest_result(spark, tmp_path):
    def add_one(df):
        assert [is_stored(previous_df) for previous_df in seen_dfs[1:]] == [
            False
        ] * len(seen_dfs[1:])
        seen_dfs.extend([df, workspace.stage(df.selectExpr("id + 1 AS id"))])
        return seen_dfs[-1]

    spark.range(2).write.parquet(str(tmp_path / "numbers"))
    seen_dfs = []
    input_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert_rows_equal(
        workspace.apply_staged_steps(input_df, [add_one] * 3), [(3,), (4,)]
    )
    assert [is_stored(df) for df in seen_dfs] == [True] + [False] * 5
    assert workspace.apply_staged_steps(input_df, []) is input_df
