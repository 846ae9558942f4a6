from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted
from tideline.llm import golay
from tideline.llm.components import find_connected_components
from tideline.llm.simhash import (
    assign_tiles,
    find_near_duplicates,
    build_spanning_edges,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_golay_code_is_perfect():
    assert golay.compute_syndromes(golay.ERRORS_BY_SYNDROME).tolist() == list(
        range(2048)
    )


@pytest.mark.parametrize(
    ("distance", "most_keys"), [(1, 33), (3, 33), (4, 33), (5, 108)]
)
def test_near_fingerprints_always_share_blocking_key(distance, most_keys):
    rng = Random(distance)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(4000)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in fingerprints
    ]
    pairs = np.array(
        [fingerprints, fingerprints ^ np.array(flip_masks, np.uint64)]
    ).view(np.int64)
    blocking_keys = defaultdict(set)
    for key, fingerprint in np.transpose(
        golay.generate_blocking_keys(pairs.ravel(), distance)
    ).tolist():
        blocking_keys[fingerprint].add(key)
    assert all(
        blocking_keys[left] & blocking_keys[right] for left, right in pairs.T.tolist()
    )
    assert max(map(len, blocking_keys.values())) <= most_keys


def test_components_match_brute_force_with_hot_keys():
    rng = Random(1)
    rows = [*EDGE_CASE_ROWS, (800, "One Two"), (801, "one\ttwo"), (None, "ONE two")]
    for cluster in range(4):
        words = generate_text(cluster, 400).split()
        for variant in rng.sample(range(60), 60):
            words[rng.randrange(400)] = f"edit{variant}"
            rows.append((100 * cluster + variant, " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    components = reference_connected_components(fingerprints, edges)
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]

    def get_component_id(value):
        return min(
            {doc_id for doc_id, other in doc_fingerprints if other in components[value]}
            - {None},
            default=None,
        )

    result = find_near_duplicates(make_documents_df(rows), block_rows=2).collect()
    assert max(map(len, components.values())) > 8
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    ) == sort_rows(
        (doc_id, value, get_component_id(value)) for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize("distance", [0, 4, 5])
def test_edges_match_pairs_within_hamming_distance(distance):
    rng, fingerprints = Random(distance), set()
    for num_flips in [distance, distance + 1] * 400:
        value = rng.getrandbits(63)
        fingerprints |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(63), num_flips)),
        }
    fingerprints_df = make_df("fingerprint long", [(value,) for value in fingerprints])
    near_pairs = [
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert collect_sorted(
        build_spanning_edges(fingerprints_df, distance, block_rows=99).distinct()
    ) == sorted(near_pairs)


def test_hot_key_splits_into_bounded_tiles_covering_all_near_pairs():
    # These fingerprints differ only in the first segment, so they share the other two's blocking keys.
    fingerprints = np.array(sorted(Random(3).sample(range(1 << 22), 2500))) + (
        12345 << 22
    )
    fingerprints_df = make_df(
        "fingerprint long", [(value,) for value in fingerprints.tolist()]
    )
    assignments = assign_tiles(
        fingerprints_df, max_distance=4, block_rows=512
    ).toArrow()
    tiles = assignments.group_by(["key", "tile"]).aggregate([("fingerprint", "list")])
    shares_tile = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for members in tiles["fingerprint_list"].to_numpy():
        indices = np.searchsorted(fingerprints, members)
        shares_tile[np.ix_(indices, indices)] = True
        assert len(members) < 2.5 * 512
    is_near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    assert is_near.sum() > 2 * len(fingerprints) and shares_tile[is_near].all()


def test_connected_components_of_chain_and_star_graphs(either_join):
    chain = Random(2).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        "high long, low long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(find_connected_components(edges_df).rows) == sorted(expected)


def test_empty_table_and_unsupported_distance():
    assert find_near_duplicates(make_documents_df([])).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicates(make_documents_df([]), max_distance=6)
