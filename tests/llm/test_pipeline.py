import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from dugout.llm import queries
from dugout.workspace import glob, get_checkpoint_dir, stage
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_filter_result,
    make_corpus,
    random_text,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import assert_rows_equal, make_df, to_tuples


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic.
    text_template = random_text(50, 40) + " write to {} today"
    rows = [
        (1, "too short"),
        (2, None),
        (3, random_text(51, 50).replace(" ", "$$ ")),
        (4, random_text(52, 50)),
        (5, random_text(52, 50)),
        (5, random_text(52, 50)),
        (6, LONG_TEXT),
        (7, LONG_TEXT + " again"),
        (8, text_template.format("kim@mail.example")),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_valid_packing(
        pieces,
        [
            (5, random_text(52, 50)),
            (6, LONG_TEXT),
            (8, text_template.format("[EMAIL]")),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "counts"), [(EDGE_CASE_ROWS, [9, 6, 6, 6, 6]), ([], [0] * 5)]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, rows, counts):
    docs = make_corpus(spark, rows).withColumn("n_chars", lit(None).cast("bigint"))
    actual_counts = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, transform in filters:
        filtered = stage(transform(spark, docs, ""))
        assert filtered.dtypes == docs.dtypes
        docs = filtered
        actual_counts.append(docs.count())
    assert [*actual_counts, pack(spark, docs, "").filter("start = 0").count()] == counts


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter(raise_error("stopped by the test").isNull())

    def run_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip(("first", "second"), stages, strict=True)),
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    docs = make_corpus(
        spark, [(1, "too short"), (2, random_text(53, 30) + " 10.0.0.1")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="stopped by the test"):
        run_stages(corpus_pipeline.apply_quality_rules, fail_while_writing)
    assert_filter_result(
        run_stages(fail_while_writing, corpus_pipeline.hide_personal_data),
        docs,
        [(2, random_text(53, 30) + " [IP]")],
    )

    checkpoint_ablation = queries.quality_rule_ablation(
        spark, "unread", str(tmp_path / "stages")
    )
    assert_rows_equal(
        checkpoint_ablation,
        to_tuples(queries.quality_rule_ablation(spark, str(tmp_path))),
    )
    assert_rows_equal(
        checkpoint_ablation.filter("n_failed > 0").select("rule", "words_decided"),
        [("too_short", 2)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(ValueError, match="other documents"):
        run_stages(fail_while_writing, fail_while_writing)


@pytest.mark.parametrize("is_kept", [False, True])
def test_run_cleans_up_intermediate_staging_dirs(spark, tmp_path, is_kept):
    def list_staging_dirs() -> set[str]:
        return set(glob(spark, f"{get_checkpoint_dir(spark)}/dugout/stage-*"))

    rows = [(1, random_text(54, 40)), (2, random_text(55, 40))]
    dirs_before = list_staging_dirs()
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages") if is_kept else None
    )
    assert len(list_staging_dirs() - dirs_before) == (0 if is_kept else 1)
    assert_valid_packing(pieces.collect(), rows)


def test_masking_recomputes_n_chars(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        (1, "é 10.0.0.1", 10),
        (2, None, None),
    )
    assert to_tuples(corpus_pipeline.hide_personal_data(spark, docs, "")) == [
        (1, "é [IP]", 6),
        (2, None, None),
    ]


def test_masking_preserves_non_numeric_n_chars_column(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, n_chars array<int>",
        (1, "é 10.0.0.1", [1, 8]),
    )
    assert to_tuples(corpus_pipeline.hide_personal_data(spark, docs, "")) == [
        (1, "é [IP]", [1, 8])
    ]
