"""Test license scanning against brute-force containment. The text surrounding the notices is synthetic."""

import re

import pytest

from rainfare.llm import queries
from rainfare.llm.license_templates import TEMPLATES, Template
from rainfare.llm.licenses import ScanSettings, find_notices, scan_licenses
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows, run_sql


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(rows):
    template_shingles = [shingles(template.text) for template in TEMPLATES]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    scored_pairs = [
        (doc_id, i, len(doc_set & template_set) / len(template_set))
        for doc_id, doc_set in doc_shingles
        for i, template_set in enumerate(template_shingles)
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def test_exact_modified_and_partial_notices_match_brute_force(spark):
    texts = []
    for i, template in enumerate(TEMPLATES):
        words = template.text.split()
        middle = len(words) // 2
        for variant in (
            words,
            [*words[:middle], "changed", *words[middle + 1 :]],
            words[:middle],
            words[1:],
        ):
            texts.append(
                f"{generate_text('aa', i, i)} {' '.join(variant).upper()}\n{generate_text('bb', 9, i)}"
            )
    texts += [
        " ".join(template.text for template in TEMPLATES),
        generate_text("aa", 20_000) + " all\n * rights reserved",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    notices_df = find_notices(
        with_conflicting_columns(make_documents(spark, rows))
    ).select("doc_id", "template", "containment")
    assert_same_rows(notices_df, brute_force_matches(rows))
    assert any(containment < 1 for *_, containment in brute_force_matches(rows))


def test_returns_one_row_per_document_and_distinguishes_similar_licenses(spark):
    rows = [
        (1, "Under CC BY-NC 4.0. All rights reserved."),
        (2, "the GNU General Public License, version 2"),
    ]
    rows += (
        [(3, None)]
        + [(4, "under the MIT License")] * 2
        + [(None, "CC BY 4.0"), (5, "Rights reserved for all.")]
    )
    assert collect_sorted_rows(scan_licenses(make_documents(spark, rows))) == [
        (None, 1, "CC-BY-4.0", 1.0),
        (1, 2, "CC-BY-NC-4.0 AND Proprietary", 1.0),
        (2, 1, "GPL-2.0", 1.0),
        (3, 0, None, None),
        (4, 1, "MIT", 1.0),
        (5, 0, None, None),
    ]


def test_lsh_bands_bound_miss_probability_and_reject_too_few_hashes():
    settings = ScanSettings()
    assert all(
        settings.miss_probability(size, settings.band_rows(size)) <= 1e-4
        for size in range(1, 9)
    )
    assert settings.band_rows(8) > settings.band_rows(1)
    with pytest.raises(ValueError, match="too few"):
        ScanSettings(hashes=16).band_rows(1)


def test_handles_empty_input_and_rejects_templates_shorter_than_a_shingle(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        find_notices(make_documents(spark, []), [Template("MIT", "MIT License")])


def test_query_finds_all_sample_notices_without_python_udfs(spark, sample_dir):
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", executed_plan(licenses_df))
    actual = {
        (row.doc_id, name)
        for row in licenses_df.collect()
        if row.licenses
        for name in row.licenses.split(" AND ")
    }
    matches = brute_force_matches(
        collect_sorted_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    assert (
        actual == {(doc_id, TEMPLATES[i].license) for doc_id, i, _ in matches} != set()
    )
