"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.execution import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row shard route start end score threshold rejected label text_hash digest node groups size lane offset block "
    "slot position selected words seeds spans kind value file length payload vector component_id key_0"
).split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS]
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def random_words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    """Generate random words of 1 to 12 letters."""
    word_ids = [rng.randrange(vocabulary) for _ in range(count)]
    return [
        "".join("abcdefghié"[int(digit)] for digit in str(word_id)) * (1 + word_id % 4)
        for word_id in word_ids
    ]


def mutate_words(rng: random.Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to the smallest ID in its connected component and the node's degree."""
    neighbours = {node: [] for node in node_ids}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    visited = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in visited:
                visited[node] = root, len(neighbours[node])
                stack += neighbours[node]
    return visited
