"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "no\u00a0break\u2003space\x1cand\x85others",
    "nul\x00inside \x00",
    "\U0001f600 日本語 ÉéİßΣ",
    "\n\nstarts and ends blank\n\n",
]

Row = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoöé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def assign_random_ids(texts: Iterable[str | None], seed: int = 0) -> list[Row]:
    """Pair texts with shuffled, sparse IDs, some negative and some beyond double precision."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-len(texts), 2 * len(texts)), len(texts))
    return [(id_ + (id_ > len(texts)) * 2**62, text) for id_, text in zip(ids, texts)]


def with_edge_case_ids(rows: Sequence[Row]) -> list[Row]:
    """Append a duplicate row, a reused ID with other text, and a duplicate text with a null ID."""
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1])]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def run_duckdb_query(data_dir: str, sql: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
