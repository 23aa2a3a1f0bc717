import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sessionmill.llm import jaccard_join as join_module
from sessionmill.llm import queries
from sessionmill.llm.components import connected_components
from sessionmill.llm.crowds import all_connected, all_linked
from sessionmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from sessionmill.llm.minhash import Similarity
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def find_component_min_ids(nodes, edges):
    min_ids = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unmerged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def brute_force_jaccard_join(texts, threshold=0.8, shingle_size=5):
    words = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
        }
        for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if min(len(a), len(b)) >= 0.4 * max(len(a), len(b))
        and (n_shared := len(a & b)) / (len(a) + len(b) - n_shared) >= threshold
    ]
    cluster_ids = find_component_min_ids(range(len(texts)), edges)
    n_links = Counter(node for edge in edges for node in edge)
    return [(i, cluster_ids[i], n_links[i]) for i in range(len(texts))]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block_texts", [16, 1024])
def test_link_counts_and_clusters_match_brute_force(spark, block_texts):
    rng = random.Random(0)
    dense_cluster = [
        apply_random_edits(prose(1, 200), rng.randint(0, 5), rng) for _ in range(150)
    ]
    chain = [
        " ".join(prose(2, 900).split()[start : start + 150])
        for start in range(0, 700, 12)
    ]
    shared_prefix_texts = [
        f"{prose(3, 80)} {prose(seed, 30)}" for seed in range(10, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *dense_cluster,
        *chain,
        *shared_prefix_texts,
        prose(1, 200).upper(),
        *[prose(4)] * 100,
    ]
    rng.shuffle(texts)
    joined = jaccard_join(documents(spark, texts), block_texts=block_texts)
    assert collect_sorted(joined) == brute_force_jaccard_join(texts)


def test_clusters_with_dense_core_and_outliers_match_brute_force(spark):
    rng = random.Random(3)
    words = prose(5, 330).split()
    # Two clusters are similar enough to share LSH buckets, but only some cross-cluster pairs match.
    originals = [" ".join(words[:300]), " ".join(words[30:]), prose(6, 60)]
    texts = [
        apply_random_edits(text, rng.randrange(10), rng) for text in originals * 70
    ]
    texts += rng.choices(texts, k=40)
    docs = documents(spark, texts)
    expected = brute_force_jaccard_join(texts)
    assert collect_sorted(jaccard_join(docs, block_texts=8)) == expected
    deduplicated = drop_near_duplicates(docs, block_texts=8)
    assert [row[0] for row in collect_sorted(deduplicated)] == sorted(
        {row[1] for row in expected}
    )


def test_templated_documents_are_linked_without_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    assign_tiles = join_module._deal_into_tiles

    def spy_assign_tiles(texts):
        tiled_row_counts.append(assign_tiles(texts).count())
        return assign_tiles(texts)

    monkeypatch.setattr(join_module, "_deal_into_tiles", spy_assign_tiles)
    prefix, suffix = prose(7, 30), prose(8, 30)
    docs = documents(
        spark, [f"{prefix} no.{doc_id} {suffix}" for doc_id in range(3000)]
    )
    assert collect_sorted(jaccard_join(docs)) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]
    assert tiled_row_counts == [0]


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_clique_and_star_members_meet_similarity_threshold(threshold):
    rng = random.Random(4)
    sets = [set(range(60)) ^ set(rng.sample(range(90), n % 20)) for n in range(200)]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in sets]

    def is_linked(i, j):
        return len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= threshold

    clique = np.flatnonzero(all_linked(arrays[:3], arrays, threshold))
    assert 1 < len(clique) < len(sets)
    assert all(is_linked(i, j) for i, j in combinations(clique, 2))
    star = all_connected(arrays[:3], arrays, threshold)
    assert star.tolist() == [is_linked(0, j) for j in range(len(sets))]


def test_threshold_is_an_inclusive_lower_bound(spark):
    texts = []
    for seed in range(200):
        words = prose(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    link_counts = [
        row[2] for row in collect_sorted(jaccard_join(documents(spark, texts)))
    ]
    assert link_counts == [1, 1, 0, 0] * 100


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(prose(seed % 5), rng.randint(0, 15), rng)
        for seed in range(60)
    ]
    joined = jaccard_join(documents(spark, texts), Similarity(0.6, 3))
    assert collect_sorted(joined) == brute_force_jaccard_join(texts, 0.6, 3)
    with pytest.raises(ValueError, match="miss too many"):
        Similarity(0.1)


def test_query_matches_brute_force(spark, medium_dir, corpus_texts):
    assert collect_sorted(
        queries.similar_documents(spark, medium_dir)
    ) == brute_force_jaccard_join(corpus_texts)


def test_posterior_matches_beta_density_integral():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    upper_tail = density[grid > 0.8].sum() / density.sum()
    assert Similarity().posterior(24, 32) == pytest.approx(upper_tail)


def test_pruning_drops_dissimilar_pairs_before_verification():
    similarity = Similarity()
    words = prose(0, 400).split()
    texts = [" ".join(words[start : start + 200]) for start in (0, 10, 20, 90, 150)]
    signatures = np.array(
        [similarity.signature(s) for s in similarity.shingles(pa.array(texts))]
    )
    pairs = np.array([(0, other) for other in range(1, 5)])
    assert similarity.prune(signatures, pairs).tolist() == [[0, 1], [0, 2]]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    near_duplicate = f"{prose(1)} more"
    rows = [
        (5, prose(1)),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, near_duplicate),
        (3, prose(2)),
        (None, prose(3)),
    ]
    docs = documents(spark, [text for _, text in rows], [id_ for id_, _ in rows])
    docs = with_clashing_columns(docs, "digest", "row", "id", "node", "n_links")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], rows[4], rows[5]]
    )
    assert Counter(map(tuple, jaccard_join(docs).collect())) == Counter(
        [(5, 3, 3), (3, 3, 3), (3, 3, 3), (None, 3, 3), (3, 3, 0), (None, None, 0)]
    )


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(300, 400))]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, parent long"
    )
    expected = find_component_min_ids({node for edge in edges for node in edge}, edges)
    assert collect_sorted(connected_components(edges_df)) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


@pytest.mark.parametrize("n_sets", [4, 80])
def test_verification_is_exact_for_small_and_large_candidate_sets(n_sets):
    rng = random.Random(n_sets)
    # The first two sets are identical; the third's similarity to them is exactly the threshold.
    sets = [set(range(50)), set(range(50)), set(range(40))]
    while len(sets) < n_sets:
        sets.append(set(range(50)) ^ set(rng.sample(range(70), rng.randrange(12))))
    pairs = list(combinations(range(n_sets), 2))
    verified_pairs = Similarity().verify(
        [np.array([*shingles], np.uint64) for shingles in sets], np.array(pairs)
    )
    assert verified_pairs.tolist() == [
        [i, j]
        for i, j in pairs
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]
