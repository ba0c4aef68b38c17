"""Corpus preparation for language model training: scoring, deduplication, redaction, mixing and batching.

The operators take DataFrames of documents (`doc_id`, `text`) or embeddings (`vec_id`, `embedding`).
Nothing else in the library imports this package.
"""

from shelfcast.functions.matrices import register_pickle_by_value

register_pickle_by_value(__name__)
