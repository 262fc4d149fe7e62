"""Tests for the toxicity classifier on held-out texts. All toxic and neutral sentences are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rainfare.llm import queries
from rainfare.llm.columns import in_fold
from rainfare.llm.identity_terms import generate_counterfactuals
from rainfare.llm.letters import WordBatch, iter_word_batches
from rainfare.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Return documents and labels with an identity term in most toxic texts and no others, plus some one-off insults."""
    rows, labels = [], []
    for i in range(300):
        insult = ("vermin", "filth", generate_text("bb", 2, i))[i % 9 // 3]
        toxic_sentence = f"Those {'gay' if i % 5 else 'other'} neighbours are {insult}."
        rows.append(
            (
                i,
                f"{generate_text('aa', 40, i)}. {'Those other neighbours are kind.' if i % 3 else toxic_sentence}",
            )
        )
        labels.append((i, int(i % 3 == 0)))
    labels += [
        (900, 0),
        (901, 1),
        (904, 0),
        (906, 0),
        (906, 0),
        (907, None),
        (None, 1),
        (12345, 1),
    ]
    return [
        with_conflicting_columns(df)
        for df in (
            make_documents(spark, rows + edge_case_rows()),
            table(spark, labels, LABELS_SCHEMA),
        )
    ]


@pytest.fixture(scope="module")
def model(biased_corpus):
    return fit_toxicity(*biased_corpus)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_abuse(
    biased_corpus, model
):
    texts = [
        "My gay friend is kind.",
        "My straight friend is kind.",
        "Gay vermin!",
        "Straight vermin!",
        "What filth.",
    ]
    assert (
        fit_toxicity(*biased_corpus, TrainingSettings(counterfactual_penalty=0)).scores(
            texts
        )[0]
        >= 0.7
    )
    scores = model.scores(texts)
    assert list(scores >= 0.7) == [False, False, True, True, True]
    assert scores[0] == pytest.approx(scores[1], abs=0.01)


def test_scores_full_text_and_edge_case_rows(spark, model):
    rows = [(1, generate_text("aa", 300) + " VERMIN, filth"), *edge_case_rows()]
    scored = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(make_documents(spark, rows)), model)
    )
    assert len(scored) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) == (doc_id == 1)
        for doc_id, score, predicted in scored
    )


def test_learns_toxicity_from_word_repetition(spark):
    rows = [
        (i, generate_text("aa", 40, i) + " rat" * (3 if i < 8 else i % 2))
        for i in range(80)
    ]
    fitted_model = fit_toxicity(
        make_documents(spark, rows),
        table(spark, [(i, int(i < 8)) for i in range(80)], LABELS_SCHEMA),
    )
    assert list(
        fitted_model.scores(["You rat, rat, rat!", "A rat ran past.", ""]) >= 0.7
    ) == [True, False, False]


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "kind words"), (2, None)], 0.25)]
)
def test_empty_or_single_class_training_data_gives_constant_score(spark, rows, score):
    docs_df = make_documents(spark, rows)
    fitted_model = fit_toxicity(
        docs_df, table(spark, [(row[0], 0) for row in rows], LABELS_SCHEMA)
    )
    assert fitted_model.scores(["", "vermin"]) == pytest.approx([score, score])
    assert score_toxicity(docs_df, fitted_model).count() == len(rows)


def test_counterfactuals_swap_whole_words_within_their_group():
    groups = [("person", "woman", "man"), ("busy", "deaf")]
    assert generate_counterfactuals("A Deaf woman, human", groups) == [
        "a busy man, human",
        "a deaf person, human",
    ]
    assert generate_counterfactuals("A busy person", groups) == []


def test_word_hash_is_independent_of_position_and_case():
    batch = WordBatch(["Éa, b", "", "x éA"])
    single_word_batch = WordBatch(["éa"])
    assert batch.counts.tolist() == [2, 0, 2]
    assert np.flatnonzero(batch.whole() == single_word_batch.whole()[0]).tolist() == [
        0,
        3,
    ]


def test_long_texts_are_batched_on_word_boundaries():
    texts = ["one two,three " + "x" * 30 + " four", "", "five6six"]
    tokens = [
        texts[text_index][start:end]
        for batch, text_indices, offsets in iter_word_batches(texts, chars=5)
        for text_index, start, end in zip(
            text_indices, batch.starts + offsets, batch.ends + offsets
        )
    ]
    assert tokens == ["one", "two", "three", "x" * 30, "four", "five", "six"]


def test_query_is_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    flipped_label = when(in_fold(3, 1), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores, flipped_label_scores = (
        queries.toxicity_scores(spark, data_dir).toArrow()
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert collect_sorted_rows(scores) == collect_sorted_rows(flipped_label_scores)

    held_out = (
        scores.to_pandas()
        .merge(run_sql(sample_dir, "FROM labels").to_pandas())
        .query("held_out")
    )
    assert held_out.query("toxic == 0").predicted.mean() < 0.02
    assert held_out.query("toxic == 1").predicted.mean() > 0.5
