"""Sample a corpus to target mixture weights, defined per level of a hierarchy such as domain, language and source.

The token budget is allocated top-down. Each node splits its share among its children by weight,
capping each child at the tokens it can supply within the maximum number of epochs. A child's
shortfall is redistributed to its siblings. Only a shortfall that they cannot cover moves up to the
parent's siblings, and so on.

Each leaf's documents are repeated over successive epochs, each with its own seeded shuffle, and the
leaf contributes the prefix of that sequence whose token count is closest to its quota.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.corpus import doc_key_columns
from shelfcast.llm.sampling import with_exclusive_running_total
from shelfcast.llm.tokens import Tokenizer, count_tokens, whole_words
from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize, materialize_and_observe, create_small_df

UNKNOWN_LABEL = "unknown"


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level. `label` is a SQL expression for a document's node. Weights are relative among siblings."""

    label: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise SettingsError(
                f"the weights of {self.label} must be finite and not negative"
            )

    def weight(self, label: Column) -> Column:
        cases = (
            when(label == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """A weighted sample of documents. `leaves` holds each leaf's `path`, `tokens`, `quota` and `selected` token count.

    Null labels map to `UNKNOWN_LABEL`, and a node with weight 0 contributes nothing.
    A null or empty text counts as zero tokens and is sampled like any other. Texts are never truncated,
    so a leaf misses its quota by at most half a document. Duplicate rows share a sort key and are
    selected together. Ids may be null or duplicated, and empty input produces no rows.
    """

    docs: DataFrame
    levels: Sequence[MixtureLevel]
    seed: int
    leaves: DataFrame
    leaf_count: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        levels: Sequence[MixtureLevel],
        budget: int | None = None,
        max_epochs: float = 2.0,
        tokenizer: Tokenizer = whole_words,
        seed: int = 0,
    ) -> "Mixture":
        """Sample `budget` tokens (by default the corpus size), capped at what `max_epochs` allows."""
        if not levels or max_epochs <= 0 or (budget or 0) < 0:
            raise SettingsError(
                "a mixture needs a level, a positive number of epochs and no negative budget"
            )
        doc_sizes = docs.select(
            *_leaf_assignment_columns(docs, levels, seed),
            count_tokens(docs["text"], tokenizer).alias("size"),
        )
        doc_sizes = doc_sizes.groupBy("path", "lot").agg(F.sum("size").alias("size"))
        doc_sizes, (row_count, total_tokens) = materialize_and_observe(
            doc_sizes, "struct(count(*), coalesce(sum(size), 0))"
        )
        leaves, leaf_count = materialize_and_observe(
            doc_sizes.groupBy("path").agg(F.sum("size").alias("tokens"))
        )
        quotas = _with_quotas(
            leaves, levels, total_tokens if budget is None else budget, max_epochs
        )
        quotas = materialize(
            quotas.withColumn("epochs", expr("quota DIV greatest(tokens, 1)"))
        )

        keyed = lookup_join(
            doc_sizes, quotas, ["path"], leaf_count, "inner"
        ).withColumn("draw", _partial_epoch_sort_key())
        ordered = with_exclusive_running_total(
            keyed, row_count, ["path"], ["draw"], col("size")
        )
        prefix = ordered.where("2 * (epochs * tokens + before) + size < 2 * quota")
        cutoffs = prefix.groupBy("path").agg(
            F.max("draw").alias("last_draw"), F.sum("size").alias("selected")
        )
        leaves = quotas.join(materialize(cutoffs), "path", "left")
        leaves = leaves.withColumn(
            "selected", expr("epochs * tokens + nvl(selected, 0)")
        )
        return cls(docs, levels, seed, materialize(leaves), leaf_count)

    def documents(self, epoch_column: str | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, repeated once per epoch in which they are selected.

        If `epoch_column` is given, it holds the zero-based epoch index and replaces any column of that name.
        """
        rows = self.docs.select(
            *_leaf_assignment_columns(self.docs, self.levels, self.seed),
            struct("*").alias("row"),
        )
        rows = lookup_join(rows, self.leaves, ["path"], self.leaf_count, "inner")
        repeats = col("epochs") + when(
            _partial_epoch_sort_key() <= col("last_draw"), 1
        ).otherwise(0)
        repeated = rows.where(repeats > 0).select(
            "row", explode(sequence(lit(0), repeats - 1)).alias("epoch")
        )
        if epoch_column:
            repeated = repeated.withColumn(
                "row", col("row").withField(f"`{epoch_column}`", col("epoch"))
            )
        return repeated.select("row.*")


def _leaf_assignment_columns(
    docs: DataFrame, levels: Sequence[MixtureLevel], seed: int
) -> list[Column]:
    """Return a document's leaf `path` and the seeded hash (`lot`) that determines its shuffle order in each epoch."""
    path = array(
        *(
            coalesce(expr(level.label).cast("string"), lit(UNKNOWN_LABEL))
            for level in levels
        )
    )
    return [
        path.alias("path"),
        xxhash64(lit(seed), *doc_key_columns(docs)).alias("lot"),
    ]


def _partial_epoch_sort_key() -> Column:
    """Return a document's sort key within its leaf's final, partial epoch."""
    return xxhash64("epochs", "lot")


def _with_quotas(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: float
) -> DataFrame:
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    eligible_leaves = leaves.where(least(*weights, col("tokens")) > 0)
    shares = create_small_df(
        leaves.sparkSession, [([], float(budget))], "path array<string>, share double"
    )
    for depth, weight in enumerate(weights):
        nodes = eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg((F.sum("tokens") * float(max_epochs)).alias("supply"))
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        shares = _allocate_budget(nodes.join(shares.toDF("parent", "budget"), "parent"))
    return leaves.join(shares, "path", "left").selectExpr(
        "path", "tokens", "bigint(round(nvl(share, 0))) AS quota"
    )


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Compute each node's `share` of its parent's `budget` by weighted max-min fair allocation (water-filling).

    A share is the node's weight times a rate common to all siblings, capped at its `supply`. Siblings reach
    their caps in ascending order of supply per weight. Assuming that only the first k are capped never
    overestimates the rate and is exact for the true k, so the maximum over k is the correct rate.
    """
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(col("supply") / col("weight"), "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    desc_window = asc_window.orderBy(desc(col("supply") / col("weight")), desc("path"))
    remaining_budget = col("budget") - F.sum("supply").over(asc_window) + col("supply")
    with_rate = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    return with_rate.select(
        "path",
        least("supply", col("weight") * F.max("rate").over(siblings)).alias("share"),
    )
