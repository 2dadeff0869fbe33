"""Synthetic text corpora and related test helpers."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from meterbook.plain_sql import LIBRARY_FOLDER, load_statements

STATEMENTS = load_statements(LIBRARY_FOLDER / "llm")

# Column names used by the operators, added to test inputs to check for name collisions.
CLASHING_COLUMNS = """bands bucket content count epoch first kept key line n_tokens n_words node path place
    removed_lines root row score size start text_key tokens toxic turns words""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "Ünï ΣΊΣΥΦΟΣ 😀 x",
    "a\x00b\x0bc\x0cd\x1ce",
    "\n\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to four syllables. Short words repeat frequently."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe qui ro su tä ve wi xo zé".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy with `num_edits` words replaced by random out-of-vocabulary tokens."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"{rng.getrandbits(28):07x}"
    return edited_words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        f"'extra' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def find_jaccard_components(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Map each key to its connected component's minimum key, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                key: min_root if root == max_root else root
                for key, root in roots.items()
            }
    return roots


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over the documents in `folder`."""
    connection = duckdb.connect(config={"threads": 1})
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
    )
    return connection
