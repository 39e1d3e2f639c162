import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardsieve.llm import jobs
from cardsieve.llm.components import connected_components
from cardsieve.llm.pivots import (
    build_candidate_blocks,
    find_near_duplicate_edges,
    compute_pivot_distances,
    iter_candidate_pairs,
)
from cardsieve.llm.simhash import drop_near_duplicates, mark_near_duplicates, simhash
from cardsieve.operators.frames import create_local_frame
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(edges) -> dict[int, int]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def make_clustered_fingerprints() -> list[int]:
    """Generate one dense cluster and many small ones, with members up to six bits apart."""
    rng, fingerprints = random.Random(1), set()
    for cluster_size, num_bits in [(150, 14), *[(6, 64)] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(num_bits), rng.randint(0, 3))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    return [value - 2**63 for value in fingerprints]


def test_simhash_matches_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "A É\x0bc\x1cd",
        "x " * 40_000 + make_text(50, 1),
    ]:
        assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_pivot_filter_keeps_exactly_the_pairs_within_chebyshev_distance():
    fingerprints = make_clustered_fingerprints()
    pivot_distances = compute_pivot_distances(np.array(fingerprints))
    blocks = np.zeros(len(fingerprints), np.int64)
    candidates = {
        frozenset(pair)
        for pairs in iter_candidate_pairs(blocks, pivot_distances, 2)
        for pair in zip(*pairs)
    }
    chebyshev_distances = np.abs(
        pivot_distances[:, :, None] - pivot_distances[:, None, :]
    ).max(axis=0)
    pairs = list(combinations(range(len(fingerprints)), 2))
    assert candidates == {
        frozenset(pair) for pair in pairs if chebyshev_distances[pair] <= 2
    }
    assert all(
        {a, b} in candidates
        for a, b in pairs
        if distance(fingerprints[a], fingerprints[b]) <= 2
    )
    assert len(candidates) < len(pairs) / 50


@pytest.mark.parametrize(
    "max_distance, tile_rows",
    [(0, 1000), (1, 8), (2, 1000), (2, 8), (2, 1), (3, 8), (3, 1)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, many_tasks, max_distance, tile_rows
):
    fingerprints = make_clustered_fingerprints()
    df = create_local_frame(spark, zip(fingerprints), "fingerprint bigint")
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_component_roots(
        find_near_duplicate_edges(df, max_distance, tile_rows).collect()
    ) == reference_component_roots(close_pairs)


def test_dense_cell_has_bounded_replication_and_block_size(spark):
    # These masks affect only every fifth near coordinate, so the whole cluster falls in one cell.
    bit_masks = [1 << 10 * n + 1 for n in range(7)] + [
        0b11 << 10 * n + 2 for n in range(7)
    ]
    cluster = [0x5555555555555555]
    for mask in bit_masks:
        cluster += [value ^ mask for value in cluster]
    df = create_local_frame(
        spark, zip(value - 2**63 for value in cluster), "fingerprint bigint"
    )
    block_sizes = build_candidate_blocks(df, 2).groupBy("block").count()
    total_rows, max_block_size = block_sizes.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert 65 * len(cluster) <= total_rows <= (65 + 9) * len(cluster)
    assert max_block_size <= 1024
    component_sizes = (
        connected_components(find_near_duplicate_edges(df, 2)).groupBy("root").count()
    )
    assert collect_rows(component_sizes) == [(min(cluster) - 2**63, len(cluster))]


def test_components_handle_long_path_star_self_loop_and_duplicate_edge(spark):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 200)),
        (900, 900),
        (100, 500),
    ]
    components_df = connected_components(
        create_local_frame(spark, edges, "x bigint, y bigint")
    )
    assert dict(collect_rows(components_df)) == reference_component_roots(edges)


def test_edge_case_documents_are_clustered_and_deduplicated(spark):
    long_text = make_text(300_000, "long")
    rows = [
        (None, "a b"),
        (1, None),
        (2, " "),
        (3, long_text),
        (4, f"{long_text} end"),
        (5, "A\tB"),
    ]
    rows += [(6, "alone"), (6, "alone"), (6, "a b")]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint", "document")
    assert collect_rows(
        mark_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, 5, False),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 3, False),
        (5, 5, True),
        (6, 5, False),
        (6, 6, True),
        (6, 6, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in (1, 3, 5, 6, 7)
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_near_duplicates_match_brute_force(spark, tiny_data):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(tiny_data)
    }
    pairs = combinations(fingerprints, 2)
    roots = reference_component_roots(
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2
    )
    actual = collect_rows(
        jobs.near_duplicates(spark, tiny_data), "doc_id", "fingerprint", "component_id"
    )
    assert roots
    assert actual == [
        (n, f"{fingerprints[n]:016x}", roots.get(n, n)) for n in sorted(fingerprints)
    ]
