"""Test HyperMinHash sketches and near-duplicate grouping against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import hyperminhash
from orderloom.llm.arrays import parent_indices, splitmix64
from orderloom.llm.near_dedup import (
    _SimilaritySearch,
    drop_near_duplicates,
    group_near_duplicates,
)
from orderloom.llm.shingles import build_prefix_buckets
from tests.helpers import to_multiset
from tests.llm.brute_force import find_near_duplicate_components, get_shingles
from tests.llm.corpora import (
    documents,
    perturb_text,
    make_edge_case_rows,
    generate_text,
)


def build_sketches(*ranges):
    sizes = np.array([len(members) for members in ranges])
    hashes = splitmix64(np.concatenate([np.arange(r.start, r.stop) for r in ranges]))
    return hyperminhash.sketch(hashes, parent_indices(sizes), len(sizes)), sizes


def make_adversarial_texts():
    """Return texts by id: a cluster near the similarity threshold, a transitive chain, a shared passage and very short texts."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    chain_words = generate_text(rng, 400).split()
    texts = [perturb_text(rng, original, rng.randrange(1, 6)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    texts += [
        "a b",
        "A  b",
        "a b c",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "",
        " ",
        None,
    ]
    return dict(zip(rng.sample(range(9_999), len(texts) + 30), texts + [original] * 30))


@pytest.mark.parametrize("size", [30, 1_000, 100_000])
def test_jaccard_estimates_are_within_error_bounds(size):
    left, sizes = build_sketches(*[range(size)] * 3)
    right, _ = build_sketches(
        *(range(shift, shift + size) for shift in (0, size // 3, size))
    )
    estimates, bucket_counts = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates[0] == 1 and estimates[2] < 0.01
    assert estimates[1] == pytest.approx(0.5, abs=3 * 0.5 / bucket_counts[1] ** 0.5)


def test_disjoint_sets_match_expected_collision_count():
    sketches, sizes = build_sketches(
        *(range(n * 2_000, (n + 1) * 2_000) for n in range(300))
    )
    collisions = ((sketches[:, None] == sketches) & (sketches > 0)).sum(axis=2)[
        np.triu_indices(300, 1)
    ]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.1
    )


@pytest.mark.parametrize("words, percent", [(4, 80), (2, 60)])
def test_groups_match_all_pairs_comparison(spark, many_blocks, words, percent):
    texts = make_adversarial_texts()
    expected = find_near_duplicate_components(texts, words, percent)
    result_df = group_near_duplicates(
        documents(spark, texts.items()), words, percent
    ).drop("text")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(get_shingles(texts[doc_id], words)), root, doc_id == root)
        for doc_id, root in expected.items()
    )


def test_prefix_filter_has_no_false_negatives(spark, many_blocks):
    texts = make_adversarial_texts()
    buckets_by_node = {node: set() for node in texts}
    nodes_df = documents(spark, texts.items()).toDF("node", "text")
    for row in build_prefix_buckets(nodes_df, 4, 80).collect():
        buckets_by_node[row.node].add(row.bucket)
    shingle_sets = {node: get_shingles(text, 4) for node, text in texts.items()}
    for left, right in combinations(shingle_sets, 2):
        if (
            100 * len(shingle_sets[left] & shingle_sets[right])
            >= 80 * len(shingle_sets[left] | shingle_sets[right])
            > 0
        ):
            assert buckets_by_node[left] & buckets_by_node[right]


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    original_links = _SimilaritySearch._links
    comparison_counts = []

    def spy_links(search, candidates_df):
        comparison_counts.append(
            candidates_df.select("node", "other.node").distinct().count()
        )
        return original_links(search, candidates_df)

    monkeypatch.setattr(_SimilaritySearch, "_links", spy_links)
    rng = random.Random(2)
    original = generate_text(rng, 150)
    docs = documents(spark, ((n, perturb_text(rng, original, 2)) for n in range(1_500)))
    assert to_multiset(
        group_near_duplicates(docs, 4).select("component_id")
    ) == to_multiset([[0]] * 1_500)
    assert sum(comparison_counts) < 30 * 1_500


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [*make_edge_case_rows(), (None, "Word"), (20, None)]
    dropped_rows = to_multiset(
        [(5, "WORD"), (None, "Word"), next(row for row in rows if row[0] == 12)]
    )
    assert (
        to_multiset(drop_near_duplicates(documents(spark, rows)))
        == to_multiset(rows) - dropped_rows
    )
