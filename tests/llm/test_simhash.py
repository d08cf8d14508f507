"""Test SimHash fingerprints and clusters against bit-counting and all-pairs references."""

from __future__ import annotations

import random

import pytest
import xxhash

from lyricmill.llm.components import connected_components
from lyricmill.llm.queries import near_duplicates
from lyricmill.llm.simhash import cluster_fingerprints, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    generate_text,
    table,
    get_texts_by_id,
)
from tests.support import assert_rows_equal, create_dataframe


def reference_simhash(text: str) -> int:
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 3
) -> list[tuple[int, int, int]]:
    """Return each document's ID, signed fingerprint and the minimum ID in its connected component."""
    rows = []
    unvisited = dict(sorted(fingerprints.items()))
    while unvisited:
        cluster_id = next(iter(unvisited))
        queue = [(cluster_id, unvisited.pop(cluster_id))]
        for doc_id, fingerprint in queue:
            neighbours = [
                n
                for n, other in unvisited.items()
                if (fingerprint ^ other).bit_count() <= max_distance
            ]
            queue += [(n, unvisited.pop(n)) for n in neighbours]
            rows.append((doc_id, (fingerprint + 2**63) % 2**64 - 2**63, cluster_id))
    return rows


def test_clusters_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "a b c d"),
        (21, generate_text(900, 5)),
        (22, generate_text(901, 5)),
    ]
    expected = reference_clusters(
        {
            doc_id: reference_simhash(text)
            for doc_id, text in get_texts_by_id(rows).items()
        }
    )
    assert {(doc_id, cluster_id) for doc_id, _, cluster_id in expected} >= {
        (3, 1),
        (6, 5),
        (22, 21),
    }
    assert_rows_equal(near_duplicate_groups(table(spark, rows)), expected)


@pytest.mark.parametrize("max_distance, crowd", [(3, 60), (1, 8)])
def test_oversized_buckets_preserve_cluster_connectivity(spark, max_distance, crowd):
    rng = random.Random(7)
    base_fingerprint = rng.getrandbits(64) | 1 << 63

    def make_flip_mask(num_bits: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(0, 64, 3), num_bits))

    fingerprints = {
        n: base_fingerprint ^ make_flip_mask(rng.randrange(4 * max_distance + 1))
        for n in range(400)
    }
    expected = reference_clusters(fingerprints, max_distance)
    assert 10 < len({cluster_id for _, _, cluster_id in expected}) < 300
    fingerprints_df = create_dataframe(
        spark, [row[:2] for row in expected], "doc_id bigint, fingerprint bigint"
    )
    assert_rows_equal(
        cluster_fingerprints(fingerprints_df, max_distance, crowd), expected
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(8).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(
        connected_components(create_dataframe(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_near_duplicates_job_matches_reference_on_sample_documents(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"] or "")
        for row in sample.records("documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, _, cluster_id in reference_clusters(fingerprints)
    ]
    assert_rows_equal(near_duplicates(spark, sample.path), expected)
