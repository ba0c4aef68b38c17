"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.session import create_small_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """id version row node root bucket starts ends copies size kept score rank tokens n_tokens features
    path lot finding parts found vector square""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "an",
        "ber",
        "ción",
        "do",
        "el",
        "für",
        "ing",
        "Ka",
        "lo",
        "ment",
        "on",
        "re",
        "st",
        "th",
        "É",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def sentences(rng: random.Random, count: int) -> str:
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        for word in generate_words(rng, count)
    )


def junk(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    return rng.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:2] * count),
        ]
    )


def generate_fake_secret(rng: random.Random) -> tuple[str, str, str]:
    """Return a random fake credential as a (prefix, secret, suffix) tuple."""
    hex_string = "".join(rng.choices("0123456789abcdef", k=40))
    key_id = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    return rng.choice(
        [
            ("", key_id, ""),
            ("password=", hex_string[:18], ""),
            ('token = "', hex_string, '"'),
        ]
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def make_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus with exact and near duplicates, shared passages, periodic text and edge-case rows."""
    rng = random.Random(seed)
    passages = [
        generate_words(rng, count) for count in (3, 9, 34, 35, 36, 60, 150, 400)
    ]
    texts = [generate_words(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [
        apply_random_edits(rng, passage, rng.randint(0, 5))
        for passage in passages
        for _ in range(8)
    ]
    texts += [
        generate_words(rng, rng.randint(0, 40))
        + rng.choice(passages)
        + generate_words(rng, rng.randint(0, 40))
        for _ in range(50)
    ]
    texts += [
        ["spam"] * 300,
        ["spam"] * 35,
        ["ab", "cd"] * 40,
        generate_words(rng, 40) * 2,
        generate_words(rng, 20_000) + passages[5],
    ]
    texts.append(apply_random_edits(rng, texts[-1], 2))
    texts = [rng.choice([" ", " ", " ", "\n", " \t "]).join(words) for words in texts]
    texts += [texts[0]] * 25 + [
        texts[40].upper(),
        texts[40].lower(),
        "x" * 3000,
        "x" * 50,
        "x" * 49,
        "\0" * 80,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "a b\x1cc\x0bd",
        "😀" * 20,
        "😀" * 13,
        "\0" * 60,
    ]
    rng.shuffle(texts)
    rows: list[Document] = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_text = " ".join(generate_words(rng, 50))
    null_id_text = " ".join(generate_words(rng, 50))
    duplicate_id_rows = [
        (7000, " ".join(passages[6])),
        (7000, " ".join(generate_words(rng, 45))),
    ]
    return [
        *rows,
        (5000, duplicate_text),
        (5000, duplicate_text),
        *duplicate_id_rows,
        (None, null_id_text),
        (None, " ".join(passages[5])),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def find_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    component = {node: {node} for node in nodes}
    for left, right in edges:
        if component[left] is not component[right]:
            merged = component[left] | component[right]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}
