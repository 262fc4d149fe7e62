"""Test quality rules against SQL and a reference implementation. The low-quality texts are synthetic."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from rainfare.llm import divergence, queries
from rainfare.llm.divergence import LanguageReference, fit_references, evaluate_quality
from tests.llm.corpus import (
    COMMON_WORDS,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows, run_sql

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
REFERENCE = LanguageReference(
    "aa", [0.9, 0.05, 0.0, 0.05, 0.0], {"ta": 0.2, "no": 0.1, "wi": 0.05}
)


def expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def jensen_shannon_distance(left, right):
    left, right = (np.array(weights) / sum(weights) for weights in (left, right))
    mean = (left + right) / 2
    return np.sqrt(
        sum(
            p * np.log2(p / m)
            for probs in (left, right)
            for p, m in zip(probs, mean)
            if p
        )
        / 2
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    repeated = " ".join(f"w{i}" for i in range(15))
    unique = " ".join(f"u{i}" for i in range(30))
    texts = ["a a a", "a a a a", "a b c x a b c", "a\n\na\n \n \na\r\n#<|"]
    texts += [f"{repeated} {unique} {repeated}", f"{repeated} u {repeated}"]
    rows = [
        *enumerate(texts),
        (10, f"{repeated} {unique[3:]} {repeated}"),
        *edge_case_rows(),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents(spark, rows)), [REFERENCE]
    )
    assert Counter(collect_sorted_rows(quality_df, *METRIC_COLUMNS)) == Counter(
        expected_metrics(*row[:2]) for row in rows
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_computes_jensen_shannon_distances_to_nearest_reference(spark):
    distant_ref = LanguageReference("bb", [0.1, 0.1, 0.1, 0.1, 0.6], {"der": 0.9})
    tied_ref = LanguageReference("zz", REFERENCE.class_shares, REFERENCE.word_shares)
    (row,) = evaluate_quality(
        make_documents(spark, [(1, "ta ta no Käro, 42 *", "bb")]),
        [tied_ref, distant_ref, REFERENCE],
    ).collect()
    assert row.nearest_lang == "aa"
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance([14, 1, 2, 1, 1], REFERENCE.class_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([2, 1, 0, 3], [0.2, 0.1, 0.05, 0.65])
    )


def test_drops_low_quality_text_and_keeps_prose_even_if_mislabelled(spark):
    clean_rows = [
        (i, generate_text(lang, 50 + 20 * i, i), lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    clean_rows += [
        (50, generate_text("aa", 200), "bb"),
        (51, generate_text("cc", 200), None),
    ]
    prose = generate_text("aa", 400, "junk")
    keywords = " ".join(
        word for word in prose.split() if word not in COMMON_WORDS["aa"]
    )
    low_quality = [
        prose.upper(),
        prose.replace(" ", "### "),
        keywords,
        " ".join(map(str, range(300))),
        "ta " * 5000,
    ]
    docs_df = make_documents(
        spark,
        [
            *clean_rows,
            *enumerate(low_quality, start=100),
            (200, low_quality[0], "a language of one"),
        ],
    )
    assert collect_sorted_rows(
        evaluate_quality(docs_df, fit_references(docs_df)).where("kept"), "doc_id"
    ) == [row[:1] for row in clean_rows]


def test_falls_back_to_base_rules_without_references(spark):
    assert (
        fit_references(make_documents(spark, []))
        == fit_references(make_documents(spark, [(1, "text", None)]))
        == []
    )
    quality_df = evaluate_quality(
        make_documents(
            spark, [(1, generate_text("aa", 50)), (2, generate_text("aa", 49))]
        ),
        [],
    )
    assert collect_sorted_rows(quality_df, "doc_id", "kept", "word_distance") == [
        (1, True, None),
        (2, False, None),
    ]


def test_query_matches_sql_and_labels_without_python_udfs_or_shuffle(spark, sample_dir):
    quality_df = queries.quality_divergence(spark, sample_dir)
    statement = (
        Path(divergence.__file__)
        .with_name("sql")
        .joinpath("quality_base_measures.sql")
        .read_text()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(quality_df))
    result = quality_df.toArrow()
    assert collect_sorted_rows(result, *METRIC_COLUMNS) == collect_sorted_rows(
        run_sql(sample_dir, statement)
    )
    labelled = (
        result.to_pandas()
        .merge(run_sql(sample_dir, "FROM labels").to_pandas())
        .query("n_words >= 50")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98
