"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from tabinsight.llm import pivots, queries, simhash
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    lower,
    prose,
    collect_texts,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    groups = find_connected_components(values, brute_force_edges(values, 2))
    for doc_id, value in doc_fingerprints:
        members = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in groups[value]
        ]
        yield doc_id, value, min(set(members) - {None}, default=None), len(members)


@pytest.fixture(scope="module")
def rows():
    article = prose("article", 1_500)
    near_duplicates = [
        article,
        article.upper(),
        *[f"{article} {prose(seed, seed)}" for seed in range(1, 25)],
    ]
    return with_edge_case_rows([*map(prose, range(10)), *near_duplicates])


def test_groups_near_duplicates_and_edge_case_rows(spark, rows):
    expected = [
        (doc_id, value - 2**64 * (value >> 63), *group)
        for doc_id, value, *group in expected_groups(rows)
    ]
    assert len({row[1] for row in expected if row[2] == 10}) > 3
    assert_rows(simhash.near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    df = documents(spark, rows)
    expected = {
        row
        for row, (doc_id, _, min_id, _) in zip(rows, expected_groups(rows))
        if doc_id == min_id
    }
    assert collect_texts(simhash.drop_near_duplicates(df), df) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(0, 500), (2, 3), (3, 500)])
def test_cell_splitting_and_tiling_preserve_connected_components(
    spark, distance, tile_size
):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(40)}
    centre = min(values)
    values |= {centre ^ rng.getrandbits(12) for _ in range(150)}
    for _ in range(150):
        values.add(
            rng.choice(sorted(values))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = [value - 2**64 * (value >> 63) for value in values]
    df = create_literal_df(spark, zip(signed), "fingerprint bigint")
    edges = pivots.find_spanning_edges(df, distance, tile_size).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, brute_force_edges(signed, distance)
    )


def test_pivot_bound_never_exceeds_hamming_distance_and_prunes_random_pairs():
    left, right = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 5_000))
    bound = np.abs(pivots.pivot_distances(left) - pivots.pivot_distances(right)).max(
        axis=1
    )
    assert (bound <= np.bitwise_count((left ^ right).view(np.uint64))).all() and (
        bound > 2
    ).all()


def test_query_matches_brute_force_on_stored_documents(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", *group)
        for doc_id, value, *group in expected_groups(rows)
    ]
    assert_rows(queries.simhash_groups(spark, small_dir), expected)
