"""Test raking (iterative proportional fitting) against a reference implementation, and the resulting sample."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, split

from rainfare.llm import mixing
from rainfare.llm.mixing import Marginal, keyword_topic, sample_mixture
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, lang string, subject int, size long"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"aa": 0.6, "bb": 0.4},
    "subject": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for i in range(6000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = "aa" if rng.random() < (0.9 if source == "web" else 0.4) else "bb"
        rows.append(
            (
                i,
                source,
                lang,
                int(rng.random() < (0.3 if lang == "aa" else 0.6)),
                rng.randint(50, 150),
            )
        )
    return with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))


def run_mix(docs_df, token_fraction, targets=TARGETS, **options):
    marginals = [Marginal(col(name), weights) for name, weights in targets.items()]
    return sample_mixture(docs_df, marginals, col("size"), token_fraction, **options)


def test_probabilities_match_reference_raking_and_sample_meets_targets(docs):
    result_df = run_mix(docs, 0.2, tolerance=1e-7)
    assert not re.search("Python|Pandas|InArrow", executed_plan(result_df))
    pdf = result_df.toArrow().to_pandas().astype({"subject": str})
    target_shares = {
        name: pdf[name].map(weights) / sum(weights.values())
        for name, weights in TARGETS.items()
    }
    raked_tokens = pdf["size"].astype(float)
    for name in list(TARGETS) * 50:
        raked_tokens *= (
            0.2
            * pdf["size"].sum()
            * target_shares[name]
            / raked_tokens.groupby(pdf[name]).transform("sum")
        )
    assert pdf.probability.to_numpy() == pytest.approx(
        (raked_tokens / pdf["size"]).to_numpy(), abs=1e-5
    )

    sampled_tokens = pdf["size"] * pdf.sampled
    for name in TARGETS:
        assert (
            np.abs(
                sampled_tokens.groupby(pdf[name]).transform("sum")
                / sampled_tokens.sum()
                - target_shares[name]
            ).max()
            < 0.04
        )


def test_distributed_raking_matches_single_task_result(docs, monkeypatch):
    single_task_rows = collect_sorted_rows(
        run_mix(docs, 0.2, max_sweeps=2), "doc_id", "probability", "sampled"
    )
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 0)
    distributed_df = run_mix(docs.repartition(5), 0.2, max_sweeps=2)
    assert_same_rows(
        distributed_df.select("doc_id", "probability", "sampled"), single_task_rows
    )


def test_fully_samples_undersized_source_and_excludes_unlisted_sources(spark):
    rows = [
        (1, "web", 700),
        (2, "books", 100),
        (3, "spam", 100),
        (4, None, 100),
        (5, "web", None),
        (None, "web", 0),
    ]
    result_df = run_mix(
        table(spark, rows, "doc_id long, source string, size long"),
        0.7,
        {"source": TARGETS["source"]},
    )
    expected = [(None, 0.0), (1, 2 / 3), (2, 1.0), (3, 0.0), (4, 0.0), (5, 0.0)]
    assert_same_rows(result_df.select("doc_id", "probability"), expected)


def test_exponent_smooths_all_categories_including_null(spark):
    docs_df = table(
        spark,
        [(1, "web", 450), (1, "web", 450), (2, None, 100)],
        "doc_id long, source string, size long",
    )
    result_df = sample_mixture(
        docs_df, [Marginal(col("source"), exponent=0.5)], col("size"), 0.3
    )
    assert_same_rows(
        result_df.select("doc_id", "probability"), [(1, 0.25), (1, 0.25), (2, 0.75)]
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert run_mix(table(spark, [], DOCS_SCHEMA), 0.5).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        Marginal(col("source"), {"web": -1})


def test_texts_with_same_top_keyword_share_a_topic(spark):
    texts = ["the harbour the harbour the mountain", "harbour", "no long word"]
    docs_df = table(spark, enumerate(texts), "doc_id long, text string")
    topics = dict(
        docs_df.select("doc_id", keyword_topic(split("text", " "), 1000)).collect()
    )
    assert topics[0] == topics[1] and topics[1] in range(1000) and topics[2] is None
