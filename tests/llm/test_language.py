"""Test the conditional random field against brute force, and language identification on held-out and mixed texts."""

import itertools

import numpy as np
import pytest

from rainfare.llm import queries
from rainfare.llm.crf import ForwardBackwardLattice
from rainfare.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(lang, 120, i), lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents(spark, rows + edge_case_rows()))
    )


def test_forward_backward_matches_sum_over_all_label_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    lattice = ForwardBackwardLattice(emissions, lengths, transitions)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_transitions() == pytest.approx(transition_counts)


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    parts = [
        ("aa", generate_text("aa", 12, "new")),
        ("bb", generate_text("bb", 5, "new")),
        ("cc", generate_text("cc", 33, "new")),
    ]
    text = "🙂 ".join(part for _, part in parts)
    (row,) = identify_languages(make_documents(spark, [(1, text)]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(33 / 50, abs=0.02))


def test_fitted_model_favours_self_transitions(model):
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_edge_case_rows_are_identified_or_marked_undetermined(spark, model):
    rows = [
        (1, generate_text("bb", 300) + " " + generate_text("cc", 2000)),
        *edge_case_rows(),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    languages = {row.doc_id: row.lang_pred for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [languages[i] for i in (1, 900, 901, 902, 903, 904, 906, None)] == [
        "cc",
        *["und"] * 4,
        "aa",
        "bb",
        "aa",
    ]


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], ("und", 0.0)), ([(1, "kamo ta", "aa")], ("aa", 1.0))]
)
def test_fits_empty_or_single_language_corpus(spark, rows, wanted):
    fitted_model = fit_language_model(make_documents(spark, rows))
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, [(1, "der")]), fitted_model),
        "lang_pred",
        "score",
    ) == [wanted]
    assert identify_languages(make_documents(spark, []), fitted_model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = run_sql(sample_dir, "SELECT doc_id, lang FROM documents").to_pandas()
    held_out = (
        queries.document_languages(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(labels)
        .query("held_out")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
