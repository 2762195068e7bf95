"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label row key id verdict kept start end length piece place host path kind hash class_id".split()

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", ("l", "n", "ra", "to"))
]


def generate_text(seed: object, words: int) -> str:
    """Generate random text with the given word count, deterministic for each seed."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=words))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"typo{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words, assuming a space-delimited script."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return with_conflicting_columns(create_df(spark, schema, rows))


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " ?! \n"),
    (904, "😀 naïve 東京 İstanbul\x00"),
    (905, LONG_TEXT),
    (906, generate_text("twice", 30)),
    (906, generate_text("twice", 30)),
    (None, generate_text("nameless", 30)),
]


def ids(rows: Iterable) -> Counter:
    """Count occurrences of each ID, taken from the first field of each row."""
    return Counter(row[0] for row in rows)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
