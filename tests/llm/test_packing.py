import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.errors import SettingsError
from shelfcast.llm.packing import find_optimal_boundaries, pack_batches
from shelfcast.llm.queries import load_training_tokenizer
from shelfcast.llm.tokens import SPLIT_PATTERN
from tests.llm.corpora import documents, make_edge_case_corpus, split_words


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def min_padded_tokens(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        count_padded_tokens(histogram, [*boundaries, max_length])
        for boundaries in candidates
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    )
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, num_buckets
    )


def test_batches_are_full_and_preserve_all_text(spark):
    rows = make_edge_case_corpus() + [(8000, "the same row again")] * 5000
    docs_df = documents(spark, rows)
    chunks = pack_batches(docs_df, max_length=64, buckets=3, token_budget=500).collect()
    assert all(
        chunk.n_tokens == len(split_words(chunk.text)) <= chunk.padded_length <= 64
        for chunk in chunks
    )
    histogram = Counter(max(chunk.n_tokens, 1) for chunk in chunks)
    assert sum(chunk.padded_length for chunk in chunks) == min_padded_tokens(
        histogram, 3
    )

    texts = defaultdict(str)
    batches = defaultdict(list)
    id_counts = Counter(doc_id for doc_id, _ in rows)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        texts[chunk.doc_id] += chunk.text
        batches[chunk.batch_id, chunk.padded_length].append(chunk.slot)
    assert all(
        texts[doc_id] == (text or "") for doc_id, text in rows if id_counts[doc_id] == 1
    )
    assert sum(map(len, texts.values())) == sum(len(text or "") for _, text in rows)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * padded_length <= 500
        for (_, padded_length), slots in batches.items()
    )
    assert (
        max(
            Counter(
                padded_length
                for (_, padded_length), slots in batches.items()
                if len(slots) < 500 // padded_length
            ).values()
        )
        == 1
    )

    repartitioned_df = pack_batches(
        docs_df.repartition(3), max_length=64, buckets=3, token_budget=500
    )
    reseeded_df = pack_batches(
        docs_df, max_length=64, buckets=3, token_budget=500, seed=1
    )
    assert (
        Counter(repartitioned_df.collect())
        == Counter(chunks)
        != Counter(reseeded_df.collect())
    )


def test_chunk_token_counts_match_reference_tokenizer(spark, tokenizers):
    tokenizer = load_training_tokenizer(tokenizers)
    reference_tokenizer = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    rng = random.Random(0)
    edge_case_strings = [*" \n\t\xa0\x85\u2003\u3000a7é😀!'\0", "  ", "'s", "word"]
    rows = [
        (doc_id, "".join(rng.choices(edge_case_strings, k=doc_id)))
        for doc_id in range(200)
    ]
    docs_df = documents(spark, [*rows, (200, None), (9999, "梦😀" * 400)])
    chunks = pack_batches(docs_df, tokenizer, max_length=100).collect()
    unspaced_chunks = sorted(
        (chunk.piece, chunk.text) for chunk in chunks if chunk.doc_id == 9999
    )
    assert (
        "".join(text for _, text in unspaced_chunks) == "梦😀" * 400
        and max(chunk.n_tokens for chunk in chunks) == 100
    )
    assert all(
        chunk.n_tokens == len(reference_tokenizer.encode_ordinary(chunk.text))
        for chunk in chunks
        if chunk.doc_id != 9999
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_batches(documents(spark, [])).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(SettingsError):
        pack_batches(documents(spark, []), max_length=100, token_budget=99)
