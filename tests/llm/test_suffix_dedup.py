from collections import Counter
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.covers import DifferenceCover
from shelfcast.llm.suffix_dedup import remove_duplicate_bytes
from shelfcast.llm.suffix_sort import SuffixSorter
from tests.llm.corpora import documents, make_edge_case_corpus


def brute_force_dedup(rows, min_length):
    docs = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(data) - min_length + 1):
            first_seen.setdefault(data[i : i + min_length], sort_key)
    for doc_id, sort_key, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if first_seen[data[i : i + min_length]] < sort_key:
                removed_mask[i : i + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), removed_mask.sum(), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def collect_results(deduped_df):
    return [
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize("longest", [1, 3, 7, 13, 21, 31, 57, 73])
def test_shift_maps_any_position_pair_into_difference_cover(longest):
    cover = DifferenceCover.within(longest)
    left, right = np.divmod(np.arange(150**2), 150)
    shift = cover.shift(left, right)
    assert cover.period == longest and shift.min() >= 0 and shift.max() < longest
    assert cover.holds(left + shift).all() and cover.holds(right + shift).all()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(b"\0ab\xff"), max_size=5), st.integers(1, 40)
        ),
        max_size=6,
    ),
    st.sampled_from([1, 7, 13, 31]),
    st.sampled_from([5, 64, 10_000]),
)
def test_blocks_form_suffix_array_of_repetitive_input(runs, period, block_size):
    data = b"".join(bytes(pattern) * count for pattern, count in runs)
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), DifferenceCover.within(period))
    blocks = sorter.blocks(np.arange(len(data)), block_size, 8)
    assert [i for block in blocks for i in block] == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_suffix_block_size_is_bounded():
    data = np.random.default_rng(0).integers(0, 256, 20_000, np.uint8)
    blocks = SuffixSorter(data, DifferenceCover.within(31)).blocks(
        np.arange(len(data)), 1000, 50
    )
    assert max(map(len, blocks)) < 2000


@pytest.mark.parametrize("size", [1, 12, 50, 120])
def test_removed_bytes_match_brute_force(spark, size):
    rows = make_edge_case_corpus(size)
    deduped_df = remove_duplicate_bytes(
        documents(spark, rows), size, block_suffixes=500
    )
    assert Counter(collect_results(deduped_df)) == Counter(
        brute_force_dedup(rows, size)
    )


def test_splitting_hot_minimizers_preserves_results(spark):
    boilerplate = (
        "This made-up notice stands in the middle of every one of the documents."
    )
    rows = [
        (doc_id, f"{doc_id**7} {boilerplate} {doc_id % 50}{'=' * (doc_id % 90)}")
        for doc_id in range(1500)
    ]
    deduped_df = remove_duplicate_bytes(documents(spark, rows), hot_excerpts=200)
    assert Counter(collect_results(deduped_df)) == Counter(brute_force_dedup(rows, 50))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "a" * 30), (2, "b" * 30), (3, "a" * 30 + "\n" + "b" * 30)]],
)
def test_removes_nothing_without_duplicates_inside_document_boundaries(spark, rows):
    assert Counter(
        collect_results(remove_duplicate_bytes(documents(spark, rows)))
    ) == Counter(brute_force_dedup(rows, 50))
