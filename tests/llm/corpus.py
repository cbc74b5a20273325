"""Helpers for building small corpora. All texts, hosts and vectors in these tests are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from seafret.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE\n",
    "Ünï cöde spaces\x1care\x85not\x00breaks 🌫 İ ǅ",
    "a a a a a a a a a",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "line\nline\n\n line\nline\r\nline",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = "ka lo mi ne su ta ver ing an del por qui ble zu".split()
    suffixes = [""] * 9 + ["."]
    words = [
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        + rng.choice(suffixes)
        for _ in range(n_words)
    ]
    return " ".join(words).rstrip(".").capitalize() + "."


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z if ``lower`` is set."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
