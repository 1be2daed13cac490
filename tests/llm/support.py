"""Test corpus builders and reference implementations for the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "İstanbul ΟΔΟΣ straße K é ́x 한국어 日本語 🎧🎧",
    "no break em\x1cunit\x85next\x00nul",
    "it's 12,345 they'RE <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "a" * 20_001,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id node key size score ids host page row document pos col kind count spread".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words. Different seeds produce unrelated sequences."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo be da".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
