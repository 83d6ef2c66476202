"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import io
import json
import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession

from skillsift.queries.registry import duckdb_sql
from skillsift.sources.schemas import INPUT_SCHEMAS

AS_OF = datetime(2025, 7, 1, 3, tzinfo=UTC)
CUTOFF = AS_OF - timedelta(days=30)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}

_STDOUT_LOCK = threading.Lock()


def create_arrow_table(table_or_ddl: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table using a named input table's schema or DDL like 'a string, b bigint'."""
    fields = [
        field.split()
        for field in INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl).split(", ")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_or_ddl, rows))


def write_tables(data_dir: Path, **rows: Iterable[Sequence[Any]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows.pop(table, [])),
            data_dir / f"{table}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def session(
    session_id: str,
    project: str | None = "/work/app",
    started_at: datetime | None = AS_OF - timedelta(days=1),
    turns: int = 5,
    machine: str = "m1",
    imported_at: datetime = AS_OF,
) -> tuple:
    """Build an `agent_sessions` row whose defaults qualify it for a new-skill proposal."""
    source_path = f"{machine}/{session_id}.jsonl"
    timestamps = (started_at, started_at)
    return (
        session_id,
        machine,
        project,
        "cli",
        "main",
        None,
        *timestamps,
        turns,
        source_path,
        imported_at,
    )


def user_entry(text: Any, **fields: Any) -> dict[str, Any]:
    """Build a user entry with one text block."""
    return {
        "type": "user",
        "message": {"content": [{"type": "text", "text": text}]},
        **fields,
    }


def call(tool: Any, skill: Any = None, **fields: Any) -> dict[str, Any]:
    """Build an assistant entry with one tool call."""
    block = {
        "type": "tool_use",
        "name": tool,
        "input": {} if skill is None else {"skill": skill},
    }
    return {"type": "assistant", "message": {"content": [block]}, **fields}


def raw(line: Any) -> bytes:
    """Return bytes unchanged and serialize any other value as a line of UTF-8 JSON."""
    return (
        line
        if isinstance(line, bytes)
        else json.dumps(line, ensure_ascii=False).encode()
    )


def build_log_tables(
    files: Mapping[str, Sequence[Any]], received_at: datetime = AS_OF
) -> dict[str, list]:
    """Build `log_files` and `log_lines` from files keyed by path, received one minute apart."""
    keys = [tuple(path.split("/", 1)) for path in files]
    return {
        "log_files": [
            (*key, received_at + timedelta(minutes=i)) for i, key in enumerate(keys)
        ],
        "log_lines": [
            (*key, line_no, raw(line))
            for key, lines in zip(keys, files.values())
            for line_no, line in enumerate(lines, 1)
        ],
    }


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=repr,
    )


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(
    plans: Iterable[str], operator: str = "Exchange"
) -> list[set[str]]:
    """Return the input column names of each `operator` node (shuffles by default) in `plans`."""
    inputs = regex.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", "".join(plans))
    return [set(regex.findall(r"(\w+)#", columns)) for columns in inputs]


def write_transcript_files(root: Path, files: Mapping[str, Sequence[Any]]) -> str:
    """Write transcripts, keyed by relative path, to files under `root`."""
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"".join(raw(line) + b"\n" for line in lines))
    return str(root)


def run_named_query_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's DuckDB SQL against the tables in `data_dir`."""
    return run_sql(data_dir, duckdb_sql(query_name))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def word_set(text: str) -> frozenset[str]:
    return frozenset(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def find_connected_components(edges: Iterable[tuple[Any, Any]]) -> set[frozenset]:
    """Find a graph's connected components by merging sets, excluding singletons."""
    components: dict[Any, set] = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )[::-1]
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }


def _to_hashable(value: Any) -> Any:
    if isinstance(value, Mapping):
        return tuple((key, _to_hashable(item)) for key, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
