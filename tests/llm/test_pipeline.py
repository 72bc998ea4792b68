import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, generate_words

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def run_on(spark, tmp_path):
    """Provide a function that runs the pipeline on (doc_id, text) rows and returns each stage's output."""

    def run_pipeline(rows, labels=(), items=()):
        doc_rows = [
            (doc_id, text, None, [None, "a", "b"][i % 3], len(text or ""))
            for i, (doc_id, text) in enumerate(rows)
        ]
        documents(spark, doc_rows, DOCS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        stage_dfs = [
            spark.read.parquet(f"{tmp_path}/stages/{name}")
            for name, _ in corpus_pipeline.STAGES
        ]
        for df in stage_dfs[:-1]:
            assert (
                df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
            )
        return [df.collect() for df in stage_dfs]

    return run_pipeline


def test_each_stage_drops_only_expected_documents(run_on):
    rng = random.Random(14)
    clean_docs = {i: generate_words(rng, 200) for i in range(40)}
    benchmark_text = " ".join(generate_words(rng, 20))
    rows = [
        (i, " ".join(words) + "\nall rights reserved")
        for i, words in clean_docs.items()
    ]
    # The low-quality documents are deliberately corrupted for this test.
    rows += [(i, "### ".join(generate_words(rng, 200))) for i in range(100, 130)]
    rows += [
        (200, rows[0][1]),
        (
            201,
            "\n".join(
                " ".join(clean_docs[1][start : start + 50])
                for start in range(0, 200, 50)
            ),
        ),
        (202, " ".join([*generate_words(rng, 180), benchmark_text])),
    ]
    labels = [(i, 1) for i in range(30)] + [(i, 0) for i in range(100, 120)]
    *filter_outputs, mix_output = run_on(rows, labels, [(1, benchmark_text)])

    remaining_bad_ids = [
        {row.doc_id for row in stage_rows} - clean_docs.keys()
        for stage_rows in filter_outputs
    ]
    assert remaining_bad_ids == [{200, 201, 202}, {201, 202}, {202}, set()]
    final_docs = {row.doc_id: row for row in filter_outputs[-1]}
    assert final_docs.keys() == clean_docs.keys()
    assert [doc_id for doc_id, row in final_docs.items() if "reserved" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    for segment in mix_output:
        assert (
            segment.text.split()
            == final_docs[segment.doc_id].text.split()[segment.first_token :][
                : segment.n_tokens
            ]
        )
    assert sum(segment.n_tokens for segment in mix_output) == pytest.approx(
        1.5 * (40 * 200 + 3), abs=2
    )


def test_all_stages_handle_edge_case_rows(run_on):
    rows = edge_case_rows(5000)
    *filter_outputs, mix_output = run_on(rows)
    assert [len(stage_rows) for stage_rows in filter_outputs] == [
        len(rows),
        len(rows),
        len(rows) - 1,
        len(rows) - 1,
    ]
    assert mix_output


def test_all_stages_handle_empty_input(run_on):
    assert run_on([]) == [[]] * 5
