"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = "id text_hash row shard pool block label score N_WORDS matches overlaps node place a.b `".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_prose(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no long phrases."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, DOCS_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (105, generate_prose(105, 60))
    return [
        (100, None),
        (101, ""),
        (102, " \t\r\n\v\f "),
        (103, generate_prose(103, 60_000)),
        (104, "x" * 300_000),
        duplicate_row,
        duplicate_row,
        (106, generate_prose(106, 50)),
        (106, generate_prose(107, 50)),
        (None, generate_prose(108, 50)),
        (None, None),
        (-7, "İstanbul ǅ ẞ 日本語 😀\x00 é   Ⱥ K"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def assert_preserves_columns(result: DataFrame, *output_columns: str) -> None:
    """Assert that all clashing columns are preserved, except those replaced by the operator's `output_columns`."""
    rows = [row.asDict() for row in result.collect()]
    assert len(rows) == len(edge_case_rows())
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_NAMES
        if name.lower() not in output_columns
    )


def min_node_per_component(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
