"""Synthetic corpus generators and brute-force reference helpers for testing the operators."""

import random
import re

import duckdb

from ledgerloom.crosscheck import build_sql
from ledgerloom.sources.scratch import literal_table
from ledgerloom.sources.tables import table_path
from tests.support import records


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> list[str]:
    """Generate synthetic words of one to four random syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of `words` with `count` randomly chosen words replaced."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), count),
            random_words(rng, count, "zy xo qi ju"),
            strict=True,
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def lines_with_edited_copies(count: int) -> tuple[list[str], list[str]]:
    """Generate unrelated 300-character lines and a copy of each with 30 characters substituted."""
    rng = random.Random(12)
    lines = ["".join(random_words(rng, 300))[:300] for _ in range(count)]
    edit_positions = [set(rng.sample(range(300), 30)) for _ in lines]
    return lines, [
        "".join("z" if pos in positions else char for pos, char in enumerate(line))
        for line, positions in zip(lines, edit_positions, strict=True)
    ]


def incompressible_texts(count: int) -> list[str]:
    """Generate unrelated texts of five random lines each, which take one byte per character in a shuffle."""
    rng = random.Random(13)
    return ["\n".join(rng.randbytes(500).hex() for _ in range(5)) for _ in range(count)]


def make_documents_df(spark, rows, extra_schema: str = ""):
    """Create a DataFrame of (doc_id, text, ...) rows with three partitions."""
    return literal_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    ).repartition(3)


def create_embeddings_df(spark, rows):
    return literal_table(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_key(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in records(df)}


def expected_rows_from_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run a query's reference SQL over `documents` in DuckDB and return the expected rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        result = connection.sql(build_sql(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
