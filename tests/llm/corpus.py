"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n",
    "one",
    "É\xa0é 𝒳 😀\x00\x1c\x85",
    "x" * 100_000,
    "to be " * 20_000,
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "text_hash",
    "_text_hash",
    "_doc_id",
    "_match",
    "_record",
    "_cascade",
    "_cascade_words",
    "row",
    "rows",
    "node",
    "size",
    "copies",
    "kept",
    "spans",
    "words",
    "n_tokens",
    "n_lines",
    "dropped",
    "features",
    "host",
    "rule",
    "suffix",
)


def documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(DOCUMENT_SCHEMA, *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` sorted by the first column of `df`, as values for one column or tuples for several."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
