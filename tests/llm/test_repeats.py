"""Test suffix sorting and substring deduplication against brute force."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm import queries
from rainfare.llm.batches import MAX_TASKS_SETTING
from rainfare.llm.repeats import PartitionSettings, remove_duplicate_substrings
from rainfare.llm.suffix_sort import Suffixes, rank_suffixes
from tests import support
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql


def brute_force_remove_repeats(rows, min_bytes):
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_seen, results = {}, Counter()
    for doc_id, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (
                first_seen.setdefault(data[start : start + min_bytes], sort_key)
                < sort_key
            ):
                removed[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results[
            doc_id,
            tuple(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 20]), max_size=40
    ),
    st.integers(1, 70),
)
def test_ranks_match_sorted_suffix_positions(parts, length):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - length + 1, 0))
    keys = [(start % 3, data[start : start + length]) for start in starts]
    ranks = rank_suffixes(
        Suffixes(np.frombuffer(data, np.uint8), starts, np.full(len(starts), length)),
        starts % 3,
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    ("min_bytes", "sizing"),
    [
        (50, PartitionSettings()),
        (50, PartitionSettings(3000, 100_000, 3)),
        (7, PartitionSettings(9000, 200_000, 20)),
        (130, PartitionSettings(5000, 150_000, 9)),
    ],
)
def test_deduplication_is_exact_regardless_of_partitioning(spark, min_bytes, sizing):
    rng = random.Random(4)
    passages = [generate_text("cc", 60, seed) for seed in range(5)] + [
        "ab" * 200,
        "x" * 300,
    ]

    def sample_excerpt():
        return rng.choice(passages)[rng.randrange(100) :][: rng.randrange(30, 200)]

    rows = [
        (i, f"{sample_excerpt()}{generate_text('aa', i % 4, i)}{sample_excerpt()}")
        for i in rng.sample(range(800), 150)
    ]
    rows += [(1000 + i, passages[0]) for i in range(80)] + edge_case_rows()
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows)), min_bytes, sizing
    )
    assert collect_results(result_df) == brute_force_remove_repeats(rows, min_bytes)


def test_deduplication_is_exact_with_far_more_shards_than_tasks(spark):
    rows = [
        (i, f"{generate_text('aa', 30, i)} {generate_text('bb', 20, i % 7)[i % 5 :]}")
        for i in range(60)
    ]
    with support.settings(spark, {MAX_TASKS_SETTING: "3"}):
        result_df = remove_duplicate_substrings(
            make_documents(spark, rows),
            sizing=PartitionSettings(block_bytes=3000, shard_bytes=40),
        )
        assert collect_results(result_df) == brute_force_remove_repeats(rows, 50)


def test_removes_only_full_windows_seen_in_documents_with_smaller_ids(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "abcdef"),
        (4, "-abcd-bcde-"),
        (5, "wxyzwxyz"),
        (6, "123é"),
        (7, "<123è>"),
    ]
    results = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            make_documents(spark, rows, 1), min_bytes=4
        ).collect()
    }
    assert [results[i].kept_text for i in range(1, 8)] == [
        "abc",
        "def",
        "abcdef",
        "---",
        "wxyzwxyz",
        "123é",
        "<>",
    ]
    assert results[7].kept_bytes == b"<\xa8>"
    assert results[7].source == "web"


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_preserves_rows_when_corpus_has_no_text(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(make_documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 50)


def test_query_counts_and_hashes_match_brute_force_on_sample(spark, sample_dir):
    rows = collect_sorted_rows(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_remove_repeats(rows, 50)
    ]
