import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    count_id_text_pairs,
    random_text,
)
from tests.support import rows_of, read_table_rows
from tiffin.llm import golay, queries, simhash
from tiffin.llm.components import EDGES_SCHEMA, find_component_roots


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_near_pairs(fingerprints: dict) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def flip_bits(value: int, bits: list[int]) -> int:
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B\tc",
        "a b c d",
        "a b c d e",
        "x " * 9,
        "ÀB c\x1cd e f g",
        LONG_TEXT,
    ],
    ids=lambda text: repr(text[:9]),
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingles_span_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr("tiffin.llm.documents._CHUNK_BYTES", 7)
    text = random_text(1, 40)
    assert simhash.fingerprint(text.encode(), size) % 2**64 == reference_fingerprint(
        text, size
    )


def test_words_within_two_bits_share_one_of_at_most_six_codeword_indices():
    flip_masks = [
        sum(bits) for n in range(3) for bits in combinations(1 << np.arange(23), n)
    ]
    for word in random.Random(1).sample(range(1 << 23), 60):
        indices, *neighbour_indices = map(
            set, golay.nearby_indices(word ^ np.array(flip_masks))
        )
        assert len(indices) in (1, 6) and all(
            indices & other for other in neighbour_indices
        )


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    for _ in range(400):
        fingerprint = flip_bits(rng.getrandbits(64), [])
        neighbour = flip_bits(fingerprint, rng.sample(range(64), distance))
        keys = [
            set(golay.fuzzy_keys(np.array([value]), distance)[0])
            for value in (fingerprint, neighbour)
        ]
        assert keys[0] & keys[1]


def test_random_fingerprints_have_low_key_collision_rate():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    bucket_sizes = np.unique(golay.fuzzy_keys(fingerprints, 4)[0], return_counts=True)[
        1
    ]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(fingerprints) ** 2 < 1e-6


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 16])
def test_dense_cluster_and_chain_components_match_brute_force(spark, bucket_rows):
    rng = random.Random(2)
    centre, chain = rng.getrandbits(64), [0]
    cluster = [
        flip_bits(centre, rng.sample(range(64), rng.randint(1, 5))) for _ in range(400)
    ]
    for _ in range(150):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    fingerprints = {value: value for value in cluster + chain}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )

    roots = dict(
        find_component_roots(
            simhash.find_near_duplicate_edges(fingerprints_df, 4, bucket_rows)
        ).collect()
    )
    assert fingerprints | roots == reference_component_roots(
        fingerprints, find_near_pairs(fingerprints)
    )


def test_finds_components_exceeding_per_task_edge_limit(spark):
    nodes = random.Random(3).sample(range(-500, 500), 90)
    edges = [*pairwise(nodes[:30]), *((nodes[30], leaf) for leaf in nodes[31:])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGES_SCHEMA
    )
    expected = {
        node: root
        for node, root in reference_component_roots(nodes, edges).items()
        if node != root
    }
    assert dict(find_component_roots(edges_df, links_per_task=30).collect()) == expected


def test_corpus_near_duplicates_match_brute_force(spark, corpus):
    documents = read_table_rows(corpus, "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    roots = reference_component_roots(fingerprints, find_near_pairs(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, corpus).collect()) == expected
    assert len(set(roots.values())) < len(set(fingerprints.values()))


def test_assigns_groups_to_edge_case_rows(odd_documents):
    groups_df = simhash.near_duplicate_groups(odd_documents).select(
        "doc_id", "component_id"
    )
    component_ids = [1, 1, 1, 4, 4, 5, 5, 5, None, 1, 6, 7]
    expected = Counter(zip((doc_id for doc_id, _ in EDGE_CASE_ROWS), component_ids))
    assert Counter(map(tuple, groups_df.collect())) == expected


def test_deduplication_keeps_one_row_per_group(odd_documents):
    deduplicated_rows = rows_of(simhash.drop_near_duplicates(odd_documents))
    assert count_id_text_pairs(deduplicated_rows) == Counter(
        EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 8, 10, 11)
    )
    assert_conflicting_columns_intact(deduplicated_rows)


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.near_duplicate_groups(no_documents).isEmpty()
