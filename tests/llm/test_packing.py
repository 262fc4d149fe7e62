"""Test sequence packing: hand-computed bins, layout invariants, and the round trip from texts to sequences."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from rainfare.llm import packing
from rainfare.llm.packing import (
    assemble_sequences,
    best_fit,
    measure,
    plan_sequence_layout,
    transformer_costs,
)
from rainfare.llm.tokens import tokenize
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COUNTS_SCHEMA = "doc_id long, n_tokens long, tokens_hash long"
TOKENS_SCHEMA = "doc_id long, tokens array<int>"
COSTS = transformer_costs((64, 128, 256), overhead=2, attention_scale=4000)


def test_best_fit_assigns_chunk_to_tightest_bin():
    assert best_fit([8, 6, 3, 1], {10: 10}) == ([0, 1, 1, 1], [0, 0, 6, 9], [10, 10])


def test_best_fit_opens_bin_with_lowest_cost_per_token():
    assert best_fit([4, 4], {4: 4, 8: 9})[2] == [4, 4]
    assert best_fit([4, 4], {4: 4, 8: 7})[2] == [8]
    assert best_fit([3, 3, 3], {5: 5, 10: 11})[2] == [10]


def test_best_fit_shrinks_underfilled_bin():
    assert best_fit([7, 4, 3], {5: 6, 10: 10}) == ([0, 1, 0], [0, 0, 7], [10, 5])


def test_layout_is_dense_and_places_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, int(rng.lognormvariate(4, 1))) for i in range(1500)]
    rows += [(2000, 100)] * 700 + [
        (None, 9),
        (2001, None),
        (2002, 0),
        (2003, -4),
        (2004, 256),
        (2005, 70_000),
    ]
    counts_df = with_conflicting_columns(
        table(spark, [(*row, 0) for row in rows], COUNTS_SCHEMA)
    )
    layout = collect_sorted_rows(
        plan_sequence_layout(counts_df, COSTS, pieces_per_shard=700)
    )
    assert layout == collect_sorted_rows(
        plan_sequence_layout(counts_df.repartition(5), COSTS, pieces_per_shard=700)
    )

    expected = Counter(
        (doc_id, start, min(256, n - start))
        for doc_id, n in rows
        for start in range(0, n or 0, 256)
    )
    assert Counter(row[3:6] for row in layout) == expected
    token_counts, capacities = Counter(), {}
    for sequence_id, capacity, position, _, _, size, _, _ in layout:
        assert position == token_counts[sequence_id]
        token_counts[sequence_id] += size
        capacities[sequence_id] = capacity
    assert all(
        capacities[seq_id] == min(size for size in COSTS if size >= used)
        for seq_id, used in token_counts.items()
    )
    assert token_counts.total() > 0.98 * sum(capacities.values())
    assert max(Counter(row[0] >> 32 for row in layout).values()) < 800


def test_handles_empty_input_and_requires_sequence_lengths(spark):
    assert plan_sequence_layout(table(spark, [], COUNTS_SCHEMA), COSTS).isEmpty()
    with pytest.raises(ValueError, match="length"):
        plan_sequence_layout(table(spark, [], COUNTS_SCHEMA), {})


def test_tokenize_appends_eos_and_does_not_truncate(spark):
    rows = [
        (1, "Hello world"),
        (2, "<|endoftext|>"),
        (3, " " * 1_200_000 + "a"),
        *edge_case_rows(),
    ]
    tokens = dict(tokenize(make_documents(spark, rows)).collect())
    assert len(tokens[3]) == 1_200_001
    assert tokens[1] == [15496, 995, 50256]
    assert tokens[2].count(50256) == 1
    assert tokens[900] == tokens[901] == []
    assert len(tokens[904]) > 30_000


def test_documents_round_trip_through_assembled_sequences(spark):
    tokenized_df = tokenize(
        make_documents(
            spark,
            [(i, generate_text("cc", 1 + 7 * i, i)) for i in range(20)] + [(99, None)],
        )
    )
    layout_df = plan_sequence_layout(measure(tokenized_df), COSTS)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(
            layout_df, tokenized_df, COSTS, pad_token=-1
        ).collect()
    }

    reconstructed = {99: []}
    for chunk in sorted(layout_df.collect(), key=lambda row: row.token_start):
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.tokens) == chunk.capacity
            and chunk.position in sequence.boundaries
        )
        reconstructed.setdefault(chunk.doc_id, []).extend(
            sequence.tokens[chunk.position :][: chunk.n_tokens]
        )
    assert reconstructed == dict(tokenized_df.collect())


def test_duplicate_rows_and_shared_or_null_ids_are_each_assembled_once(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_PER_LOT", 4)
    rows = [
        (1, [1, 2, 3]),
        (1, [4, 5, 6]),
        (None, [7, 8]),
        (None, [9, 10]),
        (2, None),
        (3, []),
    ]
    rows += [(4, list(range(20, 31)))] * 9
    tokenized_df = table(spark, rows, TOKENS_SCHEMA)
    costs = {8: 8}
    layout_df = plan_sequence_layout(measure(tokenized_df), costs, pieces_per_shard=8)
    assert collect_sorted_rows(layout_df.filter("token_start = 8"), "copy") == [
        (copy,) for copy in range(9)
    ]

    chunk_counts = Counter()
    for _, tokens, boundaries in assemble_sequences(
        layout_df, tokenized_df, costs, pad_token=0
    ).collect():
        assert len(tokens) == 8
        chunk_counts.update(
            tuple(filter(None, tokens[start:end]))
            for start, end in pairwise([*boundaries, 8])
        )
    assert chunk_counts == Counter(
        tuple(tokens[i : i + 8])
        for _, tokens in rows
        for i in range(0, len(tokens or []), 8)
    )


def test_document_modified_after_layout_is_replaced_with_padding(spark):
    layout_df = plan_sequence_layout(
        measure(table(spark, [(1, [1, 2, 3]), (2, [4, 5])], TOKENS_SCHEMA)), {6: 6}
    )
    modified_df = table(spark, [(1, [7, 8, 9]), (2, [4, 5])], TOKENS_SCHEMA)
    assert assemble_sequences(
        layout_df, modified_df, {6: 6}, pad_token=0
    ).collect() == [(0, [0, 0, 0, 4, 5, 0], [0, 3])]
