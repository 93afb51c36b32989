"""Small test corpora and naive reference implementations. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tierlake.session import create_local_dataframe

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "mé",
    "no",
    "pö",
    "ra",
    "si",
    "tu",
    "ve",
    "zo",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?! --",
    "Word",
    "two WORDS",
    "ÄRGER im Café 𠮷野家 🍺🍺\x00end",
    "it's <|endoftext|> we'll   see\n\n",
]


def prose(seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id long, text string")


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_docs_df(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`, as tuples or as scalars for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
