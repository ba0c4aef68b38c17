"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Remove exact duplicates and compute PartEnum signatures (`partenum`) for each distinct text.
2. Prune texts by their unique signatures. A signature that no other text has implies a difference
   from every other text, and most texts have enough of them to exceed the allowed differences.
3. Apply a prefix filter: each remaining text keeps its rarest shared signatures until its allowance
   of differences is used up. Two similar texts both keep the rarest signature that they share, so
   there are no false negatives, and boilerplate is filtered out.
4. Put texts that keep the same signature in a *candidate group* (the `circle` column). Signatures
   with the same lowest node id share a group, so each text belongs to few groups. Tasks compare a
   group's shingle sets in blocks of bounded size.

Clustering does not require all similar pairs. A large group is first connected through overlapping
blocks, and then only the texts outside its largest component are compared with all the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import flatten_list_array, to_list_array
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_component_labels,
)
from shelfcast.llm.corpus import DOC_KEY, Corpus, restore_doc_id, doc_key_columns
from shelfcast.llm.groups import with_group_aggregates
from shelfcast.llm.partenum import NUM_PARTS, PartEnum, ShingleSets
from shelfcast.llm.repeats import FingerprintedRanges, Spans, find_repeated_spans
from shelfcast.llm.texts import BYTES_PER_WORD, Texts, rebatch_by_bytes
from shelfcast.session import (
    materialize,
    materialize_and_clean_shuffle,
    materialize_and_observe,
)

_SHARED_SIGNATURES_TYPE = (
    "array<struct<signature: long, band: int, group: int, spoilt: int, allowance: int>>"
)
_SHINGLE_SET_SCHEMA = f"id long, version long, n_shingles long, shingles array<long>, shared {_SHARED_SIGNATURES_TYPE}"


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are n-grams of `shingle_words` ASCII-lowercased words, compared by 64-bit hash. A shorter
    text forms a single shingle. A null or blank text has no shingles and never matches. Texts are
    never truncated. Rows with duplicate or null ids are distinguished by their text, and duplicate
    rows get the same result. Empty input produces no rows. Only `doc_id` and `text` are read, so
    other columns may have any name.
    """

    docs: DataFrame
    corpus: Corpus
    sets: DataFrame
    members: DataFrame
    has_large_circles: bool
    comparer: "_Comparer"

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_texts: int = 512,
    ) -> "JaccardJoin":
        """Build the candidate groups.

        A block holds about `block_texts` texts, or fewer if they are long. Block size does not affect the results.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise SettingsError(
                "shingles need at least one word, and a threshold above 0 and up to 1"
            )
        corpus = Corpus.of(docs)
        scheme = PartEnum(Fraction(threshold).limit_denominator(1_000_000))
        comparer = _Comparer(shingle_words, scheme, block_texts)
        expected_signatures = (
            corpus.total_bytes / BYTES_PER_WORD * scheme.signatures_per_shingle
        )
        shared = find_repeated_spans(
            corpus.originals(), comparer.sign, expected_signatures
        )
        sets = (
            corpus.originals()
            .join(shared.hint("merge"), DOC_KEY, "left")
            .mapInArrow(comparer.shortlist, _SHINGLE_SET_SCHEMA)
        )
        sets = materialize_and_clean_shuffle(
            sets.withColumn("node", monotonically_increasing_id())
        )
        members = _with_block_counts(
            materialize_and_clean_shuffle(_get_candidate_group_members(sets)),
            "blocks",
            block_texts,
        )
        members = members.where("texts > 1").drop("texts")
        return cls(
            docs,
            corpus,
            sets,
            *materialize_and_observe(members, "any(blocks > 1)"),
            comparer,
        )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id`, `original_id` and `kept` for each input row.

        `component_id` is the lowest id in the connected component, and `original_id` is the lowest id with
        identical text. `kept` marks the first document of each component, with ties on id broken by text hash.
        """
        rows = self.corpus.texts.select(DOC_KEY).join(self._classified(), DOC_KEY)
        return rows.select(
            restore_doc_id(col("id")).alias("doc_id"),
            "n_shingles",
            restore_doc_id(col("leader.id")).alias("component_id"),
            restore_doc_id(col("first_id")).alias("original_id"),
            "kept",
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per connected component: its first document, with all input columns."""
        rows = self.docs.select(*doc_key_columns(self.docs), struct("*").alias("row"))
        kept_rows = rows.join(
            self._classified().where("kept").hint("merge"), DOC_KEY, "left_semi"
        )
        tiebreaker = to_json(col("row").dropFields("text"))
        return (
            kept_rows.groupBy(DOC_KEY)
            .agg(min_by("row", tiebreaker).alias("row"))
            .select("row.*")
        )

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for every matching pair of distinct texts.

        Texts are identified by `original_id`. Unlike `classes`, the output grows quadratically with
        the size of a near-duplicate cluster.
        """
        tiles = self._across(self.members.withColumn("probe_blocks", col("blocks")))
        pairs = tiles.mapInArrow(
            self.comparer.pairs,
            f"{EDGE_SCHEMA}, left_id long, right_id long, similarity double",
        )
        id_columns = (
            restore_doc_id(col(name)).alias(name) for name in ("left_id", "right_id")
        )
        return pairs.distinct().select(*id_columns, "similarity")

    def _classified(self) -> DataFrame:
        sets = self.sets.select("node", *DOC_KEY, "n_shingles").join(
            self._components(), "node", "left"
        )
        sets = sets.withColumn("root", coalesce("root", "node"))
        originals = with_group_aggregates(
            sets, ["root"], F.min(struct(*DOC_KEY)).alias("leader")
        )
        rows = self.corpus.copies.join(
            originals.withColumnRenamed("id", "first_id"), ["first_id", "version"]
        )
        representative = when(col("n_shingles") > 0, col("leader")).otherwise(
            struct(*DOC_KEY)
        )
        return rows.withColumns(
            {"leader": representative, "kept": representative == struct(*DOC_KEY)}
        )

    def _components(self) -> DataFrame:
        block_ids = array_distinct(
            array(_assign_block("blocks", 0), _assign_block("blocks", 1))
        )
        assignments = self.members.select(
            "circle", "node", explode(block_ids).alias("block")
        )
        tiles = self._tiles(
            assignments.selectExpr(
                "*", "block AS probe_block", "true AS probe", "true AS target"
            )
        )
        components = connected_components(
            tiles.mapInArrow(self.comparer.stars, EDGE_SCHEMA)
        )
        if not self.has_large_circles:
            return components
        large_groups = self.members.where("blocks > 1").join(components, "node", "left")
        large_groups = large_groups.withColumn("root", coalesce("root", "node"))
        component_sizes = large_groups.groupBy("circle", "root").count()
        largest = component_sizes.groupBy("circle").agg(
            F.max(struct("count", "root"))["root"].alias("root")
        )
        remaining = large_groups.join(
            materialize(largest), ["circle", "root"], "left_anti"
        )
        remaining, remaining_count = materialize_and_observe(remaining)
        if not remaining_count:
            return components
        probes = _with_block_counts(
            remaining, "probe_blocks", self.comparer.block_texts
        )
        return connected_components(
            components.union(
                self._across(probes).mapInArrow(self.comparer.stars, EDGE_SCHEMA)
            )
        )

    def _across(self, probes: DataFrame) -> DataFrame:
        """Build the tiles that pair each block of `probes` with each block of its candidate group."""
        targets = self.members.join(
            materialize(probes.select("circle", "probe_blocks").distinct()), "circle"
        )
        probes = probes.withColumn("block", _explode_range("blocks")).withColumn(
            "probe_block", _assign_block("probe_blocks", 0)
        )
        targets = targets.withColumn("block", _assign_block("blocks", 0)).withColumn(
            "probe_block", _explode_range("probe_blocks")
        )
        columns = ["circle", "node", "block", "probe_block"]
        assignments = probes.selectExpr(*columns, "true AS probe").union(
            targets.selectExpr(*columns, "false AS probe")
        )
        return self._tiles(assignments.withColumn("target", ~col("probe")))

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Collect each tile's texts into one row. Its `probe` texts are compared with its `target` texts."""
        joined = assignments.join(
            self.sets.where(size("shingles") > 0).select("node", "id", "shingles"),
            "node",
        )
        texts = collect_list(struct("node", "id", "probe", "target", "shingles"))
        return (
            joined.groupBy("circle", "block", "probe_block")
            .agg(texts.alias("texts"))
            .select("texts")
        )


def _get_candidate_group_members(sets: DataFrame) -> DataFrame:
    shared = sets.select("node", "n_shingles", inline("shared"))
    # Any global ordering is correct. Coarse frequency buckets let a text exhaust one candidate group before the next.
    frequency_bucket = floor(log2(count("*")))
    ranked = with_group_aggregates(
        shared,
        ["signature"],
        frequency_bucket.alias("rarity"),
        F.min("node").alias("circle"),
    )
    band_window = Window.partitionBy("node", "band").orderBy(
        "rarity", "circle", "group", "signature"
    )
    group_window = Window.partitionBy("node", "band", "group").orderBy(
        "rarity", "circle", "signature"
    )
    mismatch_count = col("spoilt") + row_number().over(group_window)
    with_cost = ranked.repartition("node").withColumn(
        "cost", mismatch_count.isin(1, NUM_PARTS).cast("int")
    )
    preceding_cost = F.sum("cost").over(
        band_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cost")
    prefix = with_cost.withColumn("spent", preceding_cost).where(
        "spent <= allowance AND rarity > 0"
    )
    return prefix.select("circle", "node", "n_shingles").distinct()


def _with_block_counts(
    members: DataFrame, output_col: str, block_texts: int
) -> DataFrame:
    """Add each candidate group's size as `texts` and the number of blocks it needs as `output_col`."""
    blocks = ceil(F.sum(greatest("n_shingles", lit(block_texts))) / block_texts**2)
    return with_group_aggregates(
        members,
        ["circle"],
        count("*").alias("texts"),
        least(blocks, count("*")).alias(output_col),
    )


def _assign_block(count_col: str, seed: int) -> Column:
    return pmod(xxhash64("circle", "node", lit(seed)), count_col)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


@dataclass(frozen=True)
class _Comparer:
    shingle_words: int
    scheme: PartEnum
    block_texts: int

    def sign(self, batch: pa.RecordBatch) -> FingerprintedRanges:
        """Return each signature as a range of length one, positioned at its index within its text."""
        signatures = self.scheme.signatures(
            ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)
        )
        slots = np.flatnonzero(signatures.used)
        rows = signatures.set_of_entry[signatures.entry_of_group[slots // NUM_PARTS]]
        return FingerprintedRanges(
            rows,
            slots - signatures.first_slots(len(batch))[rows],
            1,
            signatures.values.ravel()[slots],
        )

    def shortlist(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle count, plus the shingles and shared signatures of texts that may still match."""
        for batch in rebatch_by_bytes(batches):
            sets = ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)
            signatures = self.scheme.signatures(sets)
            rows, positions = Spans.of(batch).positions()
            slots = signatures.first_slots(len(batch))[rows] + positions
            unshared = signatures.used.copy()
            unshared.ravel()[slots] = False
            allowance = signatures.allowance_of_entry - signatures.differences_to_spoil(
                unshared
            )
            slots = slots[allowance[signatures.entry_of_group[slots // NUM_PARTS]] >= 0]
            groups = slots // NUM_PARTS
            entries = signatures.entry_of_group[groups]
            int_fields = [
                signatures.band_of_entry[entries],
                groups,
                unshared[groups].sum(axis=1),
                allowance[entries],
            ]
            shared = pa.StructArray.from_arrays(
                [
                    signatures.values.ravel()[slots].view(np.int64),
                    *(values.astype(np.int32) for values in int_fields),
                ],
                ["signature", "band", "group", "spoilt", "allowance"],
            )
            counts = np.bincount(signatures.set_of_entry[entries], minlength=len(batch))
            shingles = sets.hashes[np.repeat(counts > 0, sets.sizes)].view(np.int64)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "n_shingles": sets.sizes,
                    "shingles": to_list_array(shingles, sets.sizes * (counts > 0)),
                    "shared": to_list_array(shared, counts),
                }
            )

    def stars(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each matched text to the root of its connected component within each tile."""
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["texts"]:
                left, right, _ = self._compare(tile.values)
                nodes = tile.values.field("node").to_numpy()
                roots = nodes[
                    merge_component_labels(left, right, np.arange(len(nodes)))
                ]
                edges.append(np.stack([nodes, roots])[:, nodes != roots])
            yield pa.record_batch(list(np.hstack(edges)), ["node", "root"])

    def pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile.values for batch in batches for tile in batch["texts"]):
            left, right, similarity = self._compare(tile)
            nodes = tile.field("node").to_numpy()
            ids = tile.field("id").to_numpy()
            pairs = {
                "node": nodes[left],
                "root": nodes[right],
                "left_id": np.minimum(ids[left], ids[right]),
                "right_id": np.maximum(ids[left], ids[right]),
                "similarity": similarity,
            }
            yield pa.record_batch(pairs).filter(nodes[left] < nodes[right])

    def _compare(
        self, tile: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching probe-target pairs, as indices into the tile, and their Jaccard similarities."""
        sets = ShingleSets(*flatten_list_array(tile.field("shingles")))
        is_probe, is_target = (
            tile.field(side).to_numpy(zero_copy_only=False)
            for side in ("probe", "target")
        )
        overlaps = sets.overlaps(is_probe, is_target)
        unions = sets.sizes[is_probe, None] - overlaps + sets.sizes[is_target]
        left, right = np.nonzero(self.scheme.similar(overlaps, unions))
        return (
            np.flatnonzero(is_probe)[left],
            np.flatnonzero(is_target)[right],
            overlaps[left, right] / unions[left, right],
        )
