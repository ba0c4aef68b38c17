"""Document keys and exact-duplicate detection, applied before more expensive comparisons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, xxhash64

from shelfcast.llm.groups import with_group_aggregates
from shelfcast.llm.texts import to_utf8_bytes
from shelfcast.session import materialize_and_observe

# Documents are keyed by id and content hash, so rows with duplicate or null ids can still be distinguished.
DOC_KEY = ["id", "version"]
_NULL_ID_SENTINEL = 2**63 - 1


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return the `DOC_KEY` column expressions. A null `doc_id` sorts last."""
    return [
        coalesce(docs["doc_id"].cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(to_utf8_bytes(docs["text"])).alias("version"),
    ]


def restore_doc_id(key_id: Column) -> Column:
    return nullif(key_id, lit(_NULL_ID_SENTINEL))


@dataclass(frozen=True)
class Corpus:
    """Documents with their exact-duplicate groups.

    `texts` holds the `DOC_KEY` and text bytes of each input row. `copies` has one row per `DOC_KEY`,
    with the minimum id (`first_id`) and count (`copies`) of all rows with the same text. Every join
    uses the full `DOC_KEY`, so a query shuffles the texts only once, however often it reads them, and
    large duplicate groups are spread across partitions by id.
    """

    texts: DataFrame
    copies: DataFrame
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        texts = docs.select(
            *doc_key_columns(docs), to_utf8_bytes(docs["text"]).alias("text")
        )
        digests = texts.selectExpr(
            *DOC_KEY,
            "substr(unhex(sha2(text, 256)), 1, 16) AS digest",
            "length(text) AS size"
        )
        digest_counts = digests.groupBy(*digests.columns).agg(
            count("*").alias("repeats")
        )
        digests, total_bytes = materialize_and_observe(
            digest_counts, "coalesce(sum(size), 0)"
        )
        duplicate_stats = with_group_aggregates(
            digests,
            ["digest"],
            F.min("id").alias("first_id"),
            F.sum("repeats").alias("copies"),
        )
        return cls(
            texts, duplicate_stats.select(*DOC_KEY, "first_id", "copies"), total_bytes
        )

    def rows(self) -> DataFrame:
        """Return every input row with the columns of both `texts` and `copies`."""
        return self.texts.join(self.copies.hint("merge"), DOC_KEY)

    def originals(self) -> DataFrame:
        """Return one row per distinct text, with the `DOC_KEY` of its lowest-id document."""
        return (
            self.rows()
            .where("id <= first_id")
            .select(*DOC_KEY, "text")
            .dropDuplicates(DOC_KEY)
        )
