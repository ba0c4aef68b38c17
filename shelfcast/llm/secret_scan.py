"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The features are each candidate's length, character-class
transitions, dictionary coverage, file path and surrounding text. MLlib fits a forest on labelled
findings, and its trees are compiled to SQL expressions. A scan is then a single projection inside
the JVM: there is no shuffle, so large sources and duplicate groups cannot cause skew.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from shelfcast.llm import secret_patterns as patterns
from shelfcast.llm.sampling import bounded_sample
from shelfcast.session import materialize, materialize_and_observe

REDACTED = "[REDACTED]"
FINDING_COLUMNS = ["value", "before", "after", "path"]
_CONTEXT_CHARACTERS = 40
# A rare class is oversampled to at least this many rows so that it appears in every tree's bootstrap sample.
_MIN_TRAINING_EXAMPLES = 500


def get_frequent_words(docs: DataFrame, max_words: int = 5000) -> list[str]:
    """Return the most frequent runs of the letters a to z, for use as a dictionary of the corpus's languages.

    Only words with a relative frequency of at least one in a million are ranked, which bounds the sort for any corpus size.
    """
    words_df = docs.select(
        explode(regexp_extract_all("text", lit("[a-z]{3,16}"), 0)).alias("word")
    )
    counts_df, total = materialize_and_observe(
        words_df.groupBy("word").count(), "coalesce(sum(count), 0)"
    )
    frequent_df = counts_df.where(col("count") >= total / 1_000_000).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in frequent_df.limit(max_words).collect()]


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate: `doc_id`, `value`, the `before` and `after` context, and `path` (from the named column)."""
    return (
        docs.select("doc_id", inline(expr(_split_candidates_sql(path))))
        .where("value IS NOT NULL")
        .select("doc_id", *FINDING_COLUMNS)
    )


def apply_heuristic_labels(findings: DataFrame) -> DataFrame:
    """Add an `is_secret` label, null for ambiguous findings. Use it to bootstrap training without reviewed findings."""
    value, before = col("value"), col("before")
    has_credential_name = before.rlike(patterns.CREDENTIAL_NAME_PATTERN)
    is_benign = value.rlike(
        "|".join(
            [
                patterns.PLAIN_WORDS_PATTERN,
                patterns.PLAIN_NUMBER_PATTERN,
                patterns.UUID_PATTERN,
            ]
        )
    )
    label = (
        when(value.rlike(patterns.PLACEHOLDER_PATTERN), False)
        .when(
            value.rlike(patterns.PROVIDER_KEY_PATTERN)
            | has_credential_name & value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
            True,
        )
        .when(
            ~has_credential_name
            & (is_benign | before.rlike(patterns.DIGEST_NAME_PATTERN)),
            False,
        )
    )
    return findings.withColumn("is_secret", label)


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest. `votes` is SQL for the fraction of trees that classify a `features` array as a secret.

    A null text stays null and has no candidates, and a null path is treated as empty. Texts are never
    truncated. Rows are scored independently, so duplicate rows get the same result and ids are irrelevant.
    A tied vote counts as a secret. Empty input gives empty output, and other columns may have any name.
    """

    dictionary: Sequence[str]
    votes: str

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        num_trees: int = 31,
        max_depth: int = 8,
        max_findings: int = 40_000,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on `FINDING_COLUMNS` and `is_secret`, using at most `max_findings` distinct rows, up to half per class.

        Null labels are ignored. If only one class is present, the scanner predicts that class for
        every candidate. If there are no labels, every candidate is classified as a secret.
        """
        labelled_df = (
            findings.select(*FINDING_COLUMNS, "is_secret")
            .where("is_secret IS NOT NULL")
            .fillna("")
            .distinct()
        )
        labelled_df, class_counts = materialize_and_observe(
            labelled_df, "struct(count_if(NOT is_secret), count_if(is_secret))"
        )
        if not all(class_counts):
            return cls(dictionary, "0D" if class_counts[0] else "1D")
        negatives_df, positives_df = (
            bounded_sample(
                labelled_df.where(col("is_secret") == bool(label)),
                count,
                max_findings // 2,
            ).select(
                struct(*FINDING_COLUMNS).alias("finding"),
                explode(
                    array_repeat(lit(label), ceil(_MIN_TRAINING_EXAMPLES / count))
                ).alias("label"),
            )
            for label, count in enumerate(class_counts)
        )
        train_df = negatives_df.union(positives_df).select(
            "label", array_to_vector(expr(_features_sql(dictionary))).alias("features")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=seed
        )
        forest = classifier.fit(materialize(train_df))
        votes_sql = " + ".join(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        )
        return cls(dictionary, f"({votes_sql}) / {num_trees}")

    @classmethod
    def from_corpus(cls, docs: DataFrame, path: str | None = None) -> "SecretScanner":
        """Fit on a corpus's heuristically labelled candidates, using its frequent words as the dictionary."""
        return cls.fit(
            apply_heuristic_labels(find_candidates(docs, path)),
            get_frequent_words(docs),
        )

    def scan(self, path: str | None = None) -> Column:
        """Scan the `text` column and return a struct of the redacted `text`, `n_candidates` and a `secrets` array.

        Each secret has its zero-based `start` and `length` in input characters, and its fraction of `votes`.
        """
        votes_sql = _let_sql("features", _features_sql(self.dictionary), self.votes)
        scored_sql = f"""transform({_split_candidates_sql(path)}, finding -> named_struct(
            'gap', finding.gap, 'value', nvl(finding.value, ''), 'votes', if(finding.value IS NULL, 0D, {votes_sql})))"""
        secret_sql = """named_struct(
            'start', done.size + length(part.gap), 'length', length(part.value), 'votes', part.votes)"""
        secrets_sql = f"""aggregate(
            parts,
            named_struct('size', 0, 'secrets', CAST(array() AS array<struct<start: int, length: int, votes: double>>)),
            (done, part) -> named_struct(
                'size', done.size + length(part.gap) + length(part.value),
                'secrets', if(part.votes >= 0.5, array_append(done.secrets, {secret_sql}), done.secrets)),
            done -> done.secrets)"""
        replacement_sql = f"if(part.votes >= 0.5, '{REDACTED}', part.value)"
        redacted_sql = (
            f"array_join(transform(parts, part -> part.gap || {replacement_sql}), '')"
        )
        fields_sql = f"'text', nvl2(text, {redacted_sql}, NULL), 'n_candidates', size(parts) - 1, 'secrets', {secrets_sql}"
        return expr(_let_sql("parts", scored_sql, f"named_struct({fields_sql})"))

    def redact(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Replace each secret in `text` with `REDACTED`, leaving everything else unchanged."""
        return docs.withColumn("text", self.scan(path)["text"])


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name`, so it is evaluated once however often `body` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _split_candidates_sql(path: str | None) -> str:
    """Build SQL that splits `text` into candidates, each with its preceding `gap`. A final null-valued entry holds the remainder."""
    path_sql = f"nvl(string(`{path}`), '')" if path else "''"
    gaps_sql = f"if(size(found) > 0, split(text, r'{patterns.CANDIDATE_PATTERN}'), array(nvl(text, '')))"
    parts_sql = f"""transform(gaps, (gap, number) -> named_struct(
        'gap', gap,
        'value', get(found, number),
        'before', right(nvl(get(found, number - 1), '') || gap, {_CONTEXT_CHARACTERS}),
        'after', left(get(gaps, number + 1), {_CONTEXT_CHARACTERS}),
        'path', {path_sql}))"""
    return _let_sql(
        "found",
        f"regexp_extract_all(nvl(text, ''), r'{patterns.CANDIDATE_PATTERN}', 0)",
        _let_sql("gaps", gaps_sql, parts_sql),
    )


def _features_sql(dictionary: Sequence[str]) -> str:
    """Build SQL that computes the feature array for the `finding` struct."""
    trigrams = sorted(
        {
            trigram
            for word in dictionary
            for trigram in re.findall("(?=([a-z]{3}))", word.lower())
        }
    )
    coverage_sql = f"""size(filter(regexp_extract_all(lower(finding.value), '(?=([a-z]{{3}}))'),
        triple -> triple IN ('{"', '".join(trigrams)}')))"""
    transition_patterns = [
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
        "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
        "[0-9](?=[0-9])",
        "[A-Z](?=[A-Z])",
        "(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])",
        "[A-Za-z0-9](?=[^A-Za-z0-9])",
        r"(.)(?=\1)",
    ]
    indicators = [
        ("finding.value", patterns.PLACEHOLDER_PATTERN),
        ("finding.path", patterns.LOW_RISK_PATH_PATTERN),
        ("finding.path", patterns.CONFIG_PATH_PATTERN),
        ("finding.before", patterns.ASSIGNMENT_PATTERN),
        ("finding.before", patterns.CREDENTIAL_NAME_PATTERN),
        ("finding.before", patterns.DIGEST_NAME_PATTERN),
        ("finding.before || ' ' || finding.after", patterns.PLACEHOLDER_PATTERN),
    ]
    counts = [
        coverage_sql,
        *(
            f"regexp_count(finding.value, r'{pattern}')"
            for pattern in transition_patterns
        ),
    ]
    features = [
        "length(finding.value)",
        *(f"{count} / greatest(length(finding.value), 1)" for count in counts),
        *(f"double(({text}) RLIKE r'{pattern}')" for text, pattern in indicators),
    ]
    return f"array({', '.join(features)})"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string to nested SQL conditions. A node is `If`, subtree, `Else`, subtree, or a `Predict` leaf."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"{line.split()[-1]}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
