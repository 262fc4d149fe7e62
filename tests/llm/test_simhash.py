"""Test SimHash grouping, the Hamming join and connected components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from rainfare.llm import queries
from rainfare.llm.components import connected_components
from rainfare.llm.hamming_join import TreeSettings, find_spanning_edges
from rainfare.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from rainfare.llm.vantage_tree import VantageTree
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        )
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a b c",
        "A\tb\x0bc  d",
        "a b c d e",
        "É é x " * 3,
        "w " * 70_000,
    ],
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 4) == reference_simhash(text)


@pytest.mark.parametrize(("trees", "max_distance"), [(1, 4), (2, 4), (3, 6), (2, 0)])
def test_spanning_edges_match_brute_force_components_across_shards(
    spark, trees, max_distance
):
    rng, values = random.Random(trees), []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 7)))
            )
    values += [values[0] ^ rng.getrandbits(11) for _ in range(900)]
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    settings = TreeSettings(trees, shard_size=500, leaf_size=8)
    edges = collect_sorted_rows(
        find_spanning_edges(
            table(spark, zip(fingerprints), "fingerprint long"), max_distance, settings
        )
    )

    assert reference_connected_components(edges) == reference_connected_components(
        pairs_within_hamming_distance(fingerprints, max_distance)
    )
    assert len(edges) < 6 * len(fingerprints)


def test_vantage_tree_search_prunes_most_leaves():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    tree = VantageTree(fingerprints, 2**32 - 1, leaf_size=16)
    n_comparisons = sum(
        len(leaf_queries) * len(tree.leaves[leaf])
        for leaf, leaf_queries in tree.search(fingerprints[:100], 2)
    )
    assert n_comparisons < 0.1 * 100 * len(fingerprints)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    components_df = connected_components(
        table(spark, [*edges, (None, 8000)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.fixture(scope="module")
def rows():
    text = generate_text("aa", 1500)
    return [
        (7, text),
        (3, text.upper()),
        (5, text + " more"),
        (None, text),
        (8, generate_text("aa", 1500, 1)),
        *edge_case_rows(),
    ]


def test_component_id_is_smallest_reachable_doc_id(spark, rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows))
    )
    component_ids = [
        3,
        3,
        3,
        3,
        8,
        900,
        900,
        900,
        903,
        904,
        905,
        906,
        906,
        907,
        907,
        None,
        -5,
    ]
    expected = Counter(
        (row[0], reference_simhash(row[1]), component_id)
        for row, component_id in zip(rows, component_ids, strict=True)
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in groups_df.collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -5,
        3,
        8,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
    ]


def test_query_matches_brute_force_components_on_sample(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    fingerprints = {
        doc_id: fingerprint(text.encode(), 4) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        (i, j)
        for i in fingerprints
        for j in fingerprints
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
