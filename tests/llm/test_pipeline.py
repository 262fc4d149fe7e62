"""Test each stage of the corpus pipeline with injected low-quality and duplicate documents."""

import pytest

import corpus_pipeline
from rainfare.llm.stages import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text("aa", 60, "shared")


def run_pipeline_stages(spark, data_dir, rows):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    return [
        spark.read.parquet(f"{data_dir}/stages/{name}").toArrow()
        for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def clean():
    languages = ["aa", "bb", "cc"] * 20
    return [
        (i, generate_text(lang, 600, i), lang, "web" if i % 4 else None)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, clean):
    injected_rows = [
        (100, clean[0][1].replace(" ", "$$$ ")),
        (101, clean[0][1]),
        (102, clean[3][1] + " ta"),
    ]
    injected_rows += [
        (doc_id, f"{generate_text('aa', 200, doc_id)}\n{SHARED_PASSAGE}")
        for doc_id in (103, 104)
    ] + [(105, SHARED_PASSAGE)]
    return run_pipeline_stages(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean + injected_rows + edge_case_rows(),
    )


def texts(stage):
    return dict(zip(stage["doc_id"].to_pylist(), stage["text"].to_pylist()))


def test_each_filter_removes_injected_defects_and_preserves_clean_documents(
    stages, clean
):
    filtered, deduplicated, trimmed = map(texts, stages[:3])
    assert filtered.keys() == {*range(60), 101, 102, 103, 104, 105, 904, 906, 907, None}
    assert filtered.keys() - deduplicated.keys() == {101, 102}
    assert stages[1]["doc_id"].to_pylist().count(906) == 1
    assert deduplicated.keys() - trimmed.keys() == {105}
    assert SHARED_PASSAGE in trimmed[103] and SHARED_PASSAGE[-60:] not in trimmed[104]
    assert all(trimmed[doc_id] == text for doc_id, text, *_ in clean)
    assert all(row["n_chars"] == len(row["text"]) for row in stages[2].to_pylist())


def test_sample_is_subset_of_filtered_documents_and_is_fully_packed(stages):
    filtered_rows, sampled_rows = (stage.to_pylist() for stage in stages[2:4])
    assert 15 < len(sampled_rows) < len(filtered_rows) and all(
        row in filtered_rows for row in sampled_rows
    )
    assert set(stages[4]["doc_id"].to_pylist()) == {
        row["doc_id"] for row in sampled_rows
    }
    assert all(tuple(stage.column_names) == DOCUMENT_COLUMNS for stage in stages[:4])


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert [stage.num_rows for stage in run_pipeline_stages(spark, tmp_path, [])] == [
        0
    ] * 5


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_handle_edge_case_rows(spark, stage):
    ids = {
        row.doc_id
        for row in stage(
            spark, with_conflicting_columns(make_documents(spark, edge_case_rows())), ""
        ).collect()
    }
    assert ids and ids.isdisjoint([900, 901])
