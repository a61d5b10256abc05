"""Test the corpus pipeline with documents designed to exercise each stage."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, f"{generate_text(n, 60)}\n{generate_text(n + 500, 60)}", "abc"[n % 3])
        for n in range(100, 130)
    ]
    all_caps = (200, generate_text(200, 99).upper())
    duplicate = (201, clean[0][1])
    shared_line = (202, f"{generate_text(101, 60)}\n{generate_text(202, 70)}")
    reflowed = (203, clean[2][1].replace("\n", " "))
    too_short, at_min_length = (
        (n, f"{generate_text(103, 60)}\n{generate_text(n, n_words)}")
        for n, n_words in ((204, 49), (205, 50))
    )
    raw_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *clean,
            all_caps,
            duplicate,
            shared_line,
            reflowed,
            too_short,
            at_min_length,
        ],
    )
    raw_df.write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        raw_df,
        *(
            spark.read.parquet(str(path))
            for path in sorted((tmp_path / "out").iterdir())
        ),
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, filtered, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in collect_rows(df)) for df in stage_dfs[:-1]
    )
    assert raw - filtered == Counter([1, 2, 3, 4, None, 200])
    assert filtered - line_deduped == Counter([201, 204])
    assert stage_dfs[2].where("doc_id = 202").first().text == generate_text(202, 70)
    assert line_deduped - near_deduped == Counter([6, 203])
    assert mixed.keys() <= near_deduped.keys() and mixed[100] == 2
    assert (
        Counter(row.doc_id for row in collect_rows(stage_dfs[-1]) if row.piece == 0)
        == mixed
    )


def test_rerun_skips_completed_stages_and_retries_failed_stage(
    spark, tmp_path, monkeypatch
):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    conditions = iter(["doc_id > 0", "assert_true(doc_id < 0) IS NULL", "doc_id < 3"])

    def stage(spark, docs, sf_dir):
        return docs.where(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert sorted(row.doc_id for row in collect_rows(result_df)) == [1, 2]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "1_first",
        "2_second",
        "2_second_retry1",
    ]


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS[:3]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("stage", "n_blank_rows"),
    [("line_dedup", 4), ("near_dedup", 1), ("mix_sources", 0), ("pack_sequences", 4)],
)
def test_downstream_stages_handle_edge_cases_in_isolation(spark, stage, n_blank_rows):
    rows = collect_rows(
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, EDGE_CASE_ROWS), "unused"
        )
    )
    assert (
        sum(
            row.length == 1 if stage == "pack_sequences" else not split_words(row.text)
            for row in rows
        )
        == n_blank_rows
    )
    assert any(row.doc_id == 5 for row in rows)
