"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "line line_no key term position size copies row score label fold count shingles private match"
    " parts queue vector id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÉCOLE école İ ß   \U0001f600",
    "\x00 a\x1cb \x85c",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` synthetic words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return make_df(spark, rows, schema).coalesce(3).select("*", *extra_columns)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
