"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket candidates capture copies count family fingerprint id ids kind label leaf length load n_shingles offset "
    "path piece rank row salt score sequence_id size spans start statistics stays tokens tree variant vector"
).split()
SYLLABLES = ("an", "er", "th", "on", "re", "ble", "ing", "sh", "ü", "ción")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def embeddings(spark, rows: Iterable[tuple[int | None, Sequence | None]]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows).repartition(3)
    )


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."])
        for word in words(rng, num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` words replaced at random."""
    parts = text.split(" ")
    for word in words(rng, num_edits):
        parts[rng.randrange(len(parts))] = word
    return " ".join(parts)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
