"""Test SimHash grouping against bit-by-bit reference fingerprints and all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from crestcast.llm import simhash
from crestcast.llm.components import connected_components
from crestcast.sources.tables import create_small_df
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, to_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        propagated := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = propagated
    return labels.tolist()


def test_fingerprints_groups_and_deduplicates_documents(spark):
    text = random_text(1, 2000)
    near_duplicates = [
        (1, text),
        (2, text.upper().replace(" ", " \n")),
        (3, f"{text} and more"),
    ]
    rows = [
        *near_duplicates,
        (4, random_text(2, 2000)),
        (5, "Two words"),
        (6, "a b a b a b a b"),
        *edge_case_rows(),
    ]
    canonical_ids = {2: 1, 3: 1, -9: -10, -8: -10}
    expected = [
        (doc_id, signed(reference_simhash(text)), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(simhash.near_duplicate_groups(documents(spark, rows)), expected)
    deduplicated = [
        row
        for row in dict(rows).items()
        if row[0] is not None and row[0] not in canonical_ids
    ]
    assert_same_rows(
        simhash.drop_near_duplicates(documents(spark, rows)),
        documents(spark, deduplicated),
    )


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 2048), (4, 8), (0, 8), (7, 2048)]
)
def test_components_match_all_pairs_reference(spark, max_distance, block_rows):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [
        rng.getrandbits(24) for _ in range(200)
    ]
    for _ in range(1200):
        flipped_bits = rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = create_small_df(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    actual_df = simhash.find_fingerprint_components(df, max_distance, block_rows).drop(
        "fingerprint"
    )
    assert_same_rows(
        actual_df, [*enumerate(reference_component_labels(fingerprints, max_distance))]
    )


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = {signed(1 << i | 1 << j) for i in range(64) for j in range(64)}
    edges_df = simhash.find_fingerprint_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    )
    assert edges_df.count() < 20 * len(fingerprints)


def test_edge_count_scales_linearly_for_multi_block_component(spark):
    def count_edges(num_fingerprints):
        fingerprints_df = spark.range(num_fingerprints).toDF("fingerprint")
        return simhash.find_fingerprint_edges(fingerprints_df, block_rows=256).count()

    assert count_edges(8192) < 4.5 * count_edges(2048)


def test_finds_connected_components_across_tasks(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(5000, n) for n in range(1000, 1300)]
    edges_df = create_small_df(
        spark, [*path, *star, (-1, -2)], "node bigint, other bigint"
    )
    components = {}
    for node, root in to_sorted_rows(
        connected_components(edges_df, links_per_task=150)
    ):
        components.setdefault(root, []).append(node)
    assert sorted(components.values()) == [
        [-2, -1],
        [*range(301)],
        [*range(1000, 1300), 5000],
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
