import random
from itertools import combinations

import numpy as np
import pytest

from arpent.llm import near_dedup
from arpent.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from arpent.llm.superminhash import compute_signatures
from arpent.llm.text import mix64
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows, record_calls


def random_sets(*sizes, seed=0):
    rng = np.random.default_rng(seed)
    return [rng.integers(0, 2**64, size, np.uint64) for size in sizes]


def reference_signature(elements, n_slots):
    signature = [2**64 - 1] * n_slots
    for hashes in zip(*(mix64(elements, step).tolist() for step in range(n_slots))):
        permutation = list(range(n_slots))
        for step, hash_value in enumerate(hashes):
            swap_index = step + ((hash_value >> 32) * (n_slots - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | hash_value % 2**32
            )
    return signature


def brute_force_dedup(rows, n_words):
    shingles = {}
    for doc_id, text in rows:
        words = text.split()
        shingles[doc_id] = {
            tuple(words[n : n + n_words]) for n in range(len(words) - n_words + 1)
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        if 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    ]


def mutate_words(rng, words, n_changes):
    words = list(words)
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_early_termination_does_not_change_signatures():
    sets = random_sets(1, 0, 2, 15, 300)
    assert compute_signatures(sets, 32).tolist() == [
        reference_signature(elements, 32) for elements in sets
    ]
    subsets = random_sets(70_000, 70_000)
    union_signatures = compute_signatures([np.concatenate(subsets)], 256)
    np.testing.assert_array_equal(
        union_signatures[0], compute_signatures(subsets, 256).min(axis=0)
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(400):
        shared, left, right = random_sets(20, 10, 10, seed=seed)
        left_sig, right_sig = compute_signatures(
            [np.append(shared, left), np.append(shared, right)], 128
        )
        estimates.append(np.mean(left_sig == right_sig))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.7 * 0.5 * 0.5 / 128


def test_computes_expected_groups_with_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (5, "a b c d e f g", 4, 3),
        (4, "A\tB c\x0bd e f g h", 5, 3),
        (3, "a b c d e f g h i", 6, 3),
        (6, "a b c d e f", 3, 6),
        (7, "two words", 1, 7),
        (8, " Two\nwords ", 1, 7),
        (8, " Two\nwords ", 1, 7),
        (9, "two\xa0words", 1, 9),
        (10, "É", 1, 10),
        (11, "é", 1, 11),
        (12, None, 0, 12),
        (13, "", 0, 13),
        (14, " ", 0, 14),
        (None, "two words", 1, None),
        (15, long_text, 199_997, 15),
        (16, f"{long_text} more", 199_998, 15),
        (16, None, 0, 15),
        (17, "x x x x x x x x", 1, 17),
        (18, "x x x x x", 1, 17),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [row[:2] for row in rows]))
    assert_same_rows(
        near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)),
        [
            (doc_id, n, component, doc_id == component)
            for doc_id, _, n, component in rows
        ],
    )


def test_small_tiles_match_brute_force_on_chains_clusters_and_shared_passages(spark):
    rng = random.Random(8)
    base, passage, chain = (random_words(rng, 100) for _ in range(3))
    texts = [mutate_words(rng, base, rng.randint(0, 4)) for _ in range(60)]
    texts += [passage + random_words(rng, rng.randint(8, 30)) for _ in range(30)]
    texts += [chain := mutate_words(rng, chain, 2) for _ in range(30)]
    rows = assign_random_ids(rng, texts)
    expected = brute_force_dedup(rows, 5)
    assert 10 < sum(kept for *_, kept in expected) < 60
    with as_if_huge(spark, max_group_rows=40):
        result = near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(block_shingles=3000)
        )
        assert_same_rows(result, expected)


def test_verification_scales_linearly_for_one_large_group(spark, monkeypatch):
    verify_calls = record_calls(monkeypatch, near_dedup, "_verify")
    rng = random.Random(9)
    base = random_words(rng, 150)
    docs = make_documents_df(
        spark, assign_random_ids(rng, [mutate_words(rng, base, 1) for _ in range(1500)])
    )
    deduplicated = drop_near_duplicates(
        with_clashing_columns(docs), SimilarityConfig(block_shingles=10_000)
    )
    assert deduplicated.count() == 1
    assert_columns_preserved(deduplicated)
    assert sum(tiles.count() for tiles, _ in verify_calls) <= 3 * 1500


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    verify_calls = record_calls(monkeypatch, near_dedup, "_verify")
    rng = random.Random(10)
    template = random_words(rng, 100)
    texts = [[*template, *(f"{page}.{n}" for n in range(30))] for page in range(1000)]
    docs = make_documents_df(
        spark, enumerate(map(" ".join, [*texts, texts[5][:-8], texts[900][:-8]]))
    )
    groups = near_duplicate_groups(docs, SimilarityConfig(block_shingles=10_000))
    duplicates = groups.filter("NOT kept").select("doc_id", "component_id")
    assert_same_rows(duplicates, [(1000, 5), (1001, 900)])
    assert sum(tiles.count() for tiles, _ in verify_calls) <= 3 * 1000


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
