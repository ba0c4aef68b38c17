import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import inf

import numpy as np
import pytest

from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.partenum import NUM_PARTS, PartEnum, ShingleSets
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    find_connected_components,
    lower_ascii,
    generate_words,
    make_edge_case_corpus,
    split_words,
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and (
            similarity := Fraction(overlap, len(a) + len(b) - overlap)
        ) >= threshold:
            yield left, right, float(similarity)


def brute_force_dedup(rows, width, threshold):
    nodes = [
        (inf if doc_id is None else doc_id, index)
        for index, (doc_id, _) in enumerate(rows)
    ]
    edges = [
        (nodes[left], nodes[right])
        for left, right, _ in find_similar_pairs(rows, width, Fraction(str(threshold)))
    ]
    roots = find_connected_components(nodes, edges)
    component_ids = [rows[roots[node][1]][0] for node in nodes]
    return Counter(
        (doc_id, len(shingles(text, width)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    )


def classes(join):
    return Counter(
        map(
            tuple,
            join.classes().select("doc_id", "n_shingles", "component_id").collect(),
        )
    )


def make_near_duplicates(count):
    """Generate edited variants of two texts, many just above or below the similarity threshold."""
    rng = random.Random(count)
    originals = [generate_words(rng, 90), generate_words(rng, 55)]
    return list(
        enumerate(
            dict.fromkeys(
                " ".join(apply_random_edits(rng, originals[i % 2], i % 7))
                for i in range(count)
            )
        )
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 140), 500, 3000]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = int(union_size * (1 - threshold))
        # The shifted hashes are skewed so that all elements fall into a single part.
        for hashes in (elements, elements >> 20):
            for num_left_only in {0, num_differences // 2}:
                pair = [
                    hashes[: union_size - num_differences + num_left_only],
                    hashes[num_left_only:],
                ]
                signatures = scheme.signatures(
                    ShingleSets(np.concatenate(pair), np.array([*map(len, pair)]))
                )
                offset = signatures.first_slots(2)[1] // NUM_PARTS
                left = signatures.values[:offset][signatures.used[:offset]]
                right = signatures.values[offset:][signatures.used[offset:]]
                assert len(np.intersect1d(left, right))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_clusters_match_brute_force(spark, width, threshold):
    rows = make_edge_case_corpus(width)
    assert classes(
        JaccardJoin.of(documents(spark, rows), width, threshold)
    ) == brute_force_dedup(rows, width, threshold)


def test_finds_all_pairs_in_groups_exceeding_block_size(spark):
    rows = make_near_duplicates(300)
    join = JaccardJoin.of(documents(spark, rows), block_texts=20)
    assert join.has_large_circles and classes(join) == brute_force_dedup(rows, 5, 0.8)
    assert sorted(map(tuple, join.links().collect())) == list(
        find_similar_pairs(rows, 5, Fraction(4, 5))
    )


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    words = generate_words(random.Random(0), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-3])
    docs_df = documents(
        spark,
        [
            (4, text),
            (2, near_duplicate),
            (2, near_duplicate),
            (9, text),
            (5, "other"),
            (6, None),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = JaccardJoin.of(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        set(docs_df.where("doc_id NOT IN (4, 9)").collect())
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_similar_pairs(spark, rows):
    join = JaccardJoin.of(documents(spark, rows))
    assert classes(join) == brute_force_dedup(rows, 5, 0.8) and join.links().isEmpty()
