"""Rank documents by quality with a Bradley-Terry model and filter out those below a quantile.

A document's *strength* is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference in their strengths. Pairwise
preferences only determine strengths up to a constant, so the acceptance cutoff is chosen after
fitting, as a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import sizes_to_offsets, to_list_array
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.text_features import describe
from shelfcast.llm.texts import Texts, map_texts
from shelfcast.llm.vectors import to_padded_matrix
from shelfcast.session import materialize, materialize_and_observe

# The score of a document whose strength is exactly at the cutoff.
ACCEPTANCE_THRESHOLD = 0.7
_SCORE_HISTOGRAM_BINS = 1 << 16
_NEWTON_ITERATIONS = 50


def quality_features(text: Column) -> Column:
    """Return the feature array for a whole text. The array is empty if the text is null or has no words."""

    def extract_features(texts: Texts) -> pa.Array:
        matrix = describe(texts)
        has_words = np.logical_or.reduceat(texts.in_word(), texts.starts)
        return to_list_array(matrix[has_words].ravel(), has_words * matrix.shape[1])

    return map_texts(extract_features, "array<float>", text)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize the `doc_id` and `features` of each document."""
    return materialize(
        docs.select("doc_id", quality_features(docs["text"]).alias("features"))
    )


def build_preference_pairs(labels: DataFrame, num_rounds: int = 4) -> DataFrame:
    """Build about `num_rounds` pairs per labeled document, each with a `winner` of `quality` 1 and a `loser` of 0.

    Each round hashes the documents into small pools and pairs each with an opposite-label document from its pool.
    """
    labels = _get_unambiguous_labels(labels)
    [[minority_count]] = labels.selectExpr(
        "least(count_if(good), count_if(NOT good))"
    ).collect()
    pooled_df = labels.withColumn("match", explode(sequence(lit(1), lit(num_rounds))))
    pooled_df = pooled_df.withColumn("draw", xxhash64("doc_id", "match"))
    pooled_df = pooled_df.withColumn("pool", pmod("draw", lit(minority_count // 2 + 1)))
    opposite_groups = pooled_df.groupBy("match", "pool", (~col("good")).alias("good"))
    paired_df = pooled_df.join(
        materialize(opposite_groups.agg(min_by("doc_id", "draw").alias("other"))),
        ["match", "pool", "good"],
    )
    return paired_df.selectExpr(
        "if(good, doc_id, other) AS winner", "if(good, other, doc_id) AS loser"
    )


@dataclass(frozen=True)
class QualityRanker:
    """A fitted model: feature `weights`, a strength `cutoff`, and the fraction of the corpus below it (`rejected`).

    Text that is null or has no words scores 0. Identical texts get identical scores, so ties and duplicate
    rows are accepted or rejected together. Labels that are null, conflicting or match no document are
    ignored. If there are no preference pairs, as with empty input, all texts have the same strength.
    """

    weights: tuple[float, ...]
    cutoff: float
    rejected: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        preferences: DataFrame,
        *,
        reject_share: float | None = None,
        labels: DataFrame | None = None,
        max_pairs: int = 50_000,
        penalty: float = 1e-3,
    ) -> "QualityRanker":
        """Fit the model on a seeded sample of at most `max_pairs` (`winner`, `loser`) id pairs.

        `features_df` is the output of `extract_document_features` for the whole corpus. The cutoff is its
        `reject_share` quantile or, if `labels` is given instead, the quantile that misclassifies the fewest.
        """
        if (reject_share is None) == (labels is None):
            raise SettingsError(
                "give either the share of documents to reject, or labels to choose it by"
            )
        pairs_df = bounded_sample(
            *materialize_and_observe(preferences.select("winner", "loser").distinct()),
            max_pairs,
        )
        pairs_df = materialize(pairs_df)
        features_df = features_df.select("doc_id", "features").where(
            size("features") > 0
        )
        sampled_ids_df = broadcast(
            pairs_df.selectExpr("explode(array(winner, loser)) AS doc_id")
        )
        sampled_features_df = (
            features_df.join(sampled_ids_df, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("features"))
        )
        for side in ("winner", "loser"):
            pairs_df = pairs_df.join(
                sampled_features_df.toDF(side, f"{side}_features"), side
            )
        feature_diff = zip_with(
            "winner_features", "loser_features", lambda winner, loser: winner - loser
        )
        sample = (
            pairs_df.select(
                xxhash64("winner", "loser").alias("pair"), feature_diff.alias("lead")
            )
            .toArrow()
            .sort_by("pair")
        )
        weights = fit_bradley_terry(to_padded_matrix(sample["lead"]), penalty)
        return cls(weights, *_choose_cutoff(features_df, weights, reject_share, labels))

    @classmethod
    def from_labels(cls, features_df: DataFrame, labels: DataFrame) -> "QualityRanker":
        """Fit on pairs that prefer `quality` 1 to quality 0, and use the same labels to choose the cutoff."""
        labels = materialize(
            labels.select("doc_id", "quality").join(features_df, "doc_id", "left_semi")
        )
        return cls.fit(features_df, build_preference_pairs(labels), labels=labels)

    def score(self, features: Column) -> Column:
        """Return the win probability against a baseline chosen so that the cutoff scores `ACCEPTANCE_THRESHOLD`."""
        logit = (
            _linear_score(features, self.weights)
            - self.cutoff
            + log(ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
        )
        return when(size(features) > 0, 1 / (1 + exp(-logit))).otherwise(0.0)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the documents whose `text` meets the cutoff, leaving their columns unchanged."""
        return docs.where(
            self.score(quality_features(docs["text"])) >= ACCEPTANCE_THRESHOLD
        )


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> tuple[float, ...]:
    """Return the weights that minimize the mean logistic loss on winner-minus-loser features, with a ridge penalty."""
    if not len(differences):
        return ()
    scales = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    scaled = differences / scales
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = penalty * weights - error_probs @ scaled / len(scaled)
        hessian = scaled.T * (error_probs * (1 - error_probs)) @ scaled / len(
            scaled
        ) + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
        if np.abs(gradient).max() < 1e-10:
            break
    return tuple((weights / scales).tolist())


def _linear_score(features: Column, weights: tuple[float, ...]) -> Column:
    return sum(
        (get(features, index) * weight for index, weight in enumerate(weights)),
        lit(0.0),
    )


def _get_unambiguous_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.select("doc_id", "quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    means_df = valid_df.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return means_df.where("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS good"
    )


def _choose_cutoff(
    features_df: DataFrame,
    weights: tuple[float, ...],
    reject_share: float | None,
    labels: DataFrame | None,
) -> tuple[float, float]:
    """Return the cutoff and its quantile level from a strength histogram, whose size is bounded by the feature range."""
    bin_width = (sum(map(abs, weights)) or 1.0) / _SCORE_HISTOGRAM_BINS
    binned_df = features_df.select(
        "doc_id",
        floor(_linear_score(col("features"), weights) / bin_width).alias("bin"),
    )
    binned_df = (
        binned_df.join(_get_unambiguous_labels(labels), "doc_id", "left")
        if labels
        else binned_df.withColumn("good", lit(True))
    )
    histogram = (
        binned_df.groupBy("bin")
        .agg(count("*"), expr("count_if(good) - count_if(NOT good)"))
        .collect()
    )
    if not histogram:
        return -1.0, 0.0
    bins, doc_counts, rejection_costs = np.array(sorted(histogram)).T
    quantiles = np.concatenate(
        [
            [bins[0] * bin_width - 1],
            (bins[:-1] + 1 + bins[1:]) / 2 * bin_width,
            [bins[-1] * bin_width + 1],
        ]
    )
    levels = sizes_to_offsets(doc_counts) / doc_counts.sum()
    losses = (
        sizes_to_offsets(rejection_costs) if labels else np.abs(levels - reject_share)
    )
    best_indices = np.flatnonzero(losses == losses.min())
    cutoff_index = best_indices[(len(best_indices) - 1) // 2]
    return float(quantiles[cutoff_index]), float(levels[cutoff_index])
