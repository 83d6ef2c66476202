"""Ingestion from on-disk directory trees. Files are synthetic, and some are deliberately corrupt."""

import os
from itertools import groupby

import pytest

from skillsift.library.catalog import skill_catalog
from skillsift.plans import draining
from skillsift.plans.importing import import_logs, session_totals
from skillsift.sources.remote_files import list_files_recursive, open_folder
from skillsift.sources.session_store import open_session_tables, session_store
from skillsift.sources.trees import open_log_tree, open_logs, read_skill_tree
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_named_query_sql,
    read_table_rows,
    collect_sorted_tuples,
    user_entry,
    write_transcript_files,
)


def test_preserves_line_bytes_and_order_across_splits(spark, tmp_path):
    files = {
        "m 1+é/long%20.jsonl": [b"line %d" % i for i in range(5_000)],
        "m=2/odd.jsonl": [b"", b"a\rb\r", b"\xff\xfe", b""],
        "_m/.wide.jsonl": [b"x" * 4095, b"y" * 10_000, b"z"],
    }
    ignored_files = dict.fromkeys(
        ["stray.jsonl", "m=2/notes.txt", "m=2/processed/old.jsonl"], [b"x"]
    )
    root = write_transcript_files(tmp_path / "logs [1]", files | ignored_files)
    logs = open_log_tree(spark, root, range_bytes=4096)

    assert {
        "/".join(key)
        for key in collect_sorted_tuples(logs.files, "machine", "file_name")
    } == set(files)
    assert sorted(
        collect_sorted_tuples(logs.without_gaps(logs.lines_of(logs.files)))
    ) == sorted(
        (*path.split("/", 1), line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    )


def test_reads_only_selected_files_without_shuffling_lines(spark, tmp_path, capsys):
    logs = open_logs(
        spark,
        write_transcript_files(
            tmp_path, {"m/old.jsonl": [b"old"], "m/new.jsonl": [b"new"]}
        ),
    )
    lines_df = logs.lines_of(logs.files.where("file_name = 'new.jsonl'"))
    assert collect_sorted_tuples(lines_df, "raw_line") == [(b"new",)]
    lines_df.explain()
    assert "raw_line" not in capsys.readouterr().out.partition("Exchange")[2]


def read_file_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_drain_processes_all_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    files = {
        "m/a.jsonl": [user_entry("one", sessionId="a")],
        "_ci/b.jsonl": [user_entry("two", sessionId="b")],
        "m/_c.jsonl": [user_entry("three", sessionId="c")],
        "m/.empty.jsonl": [],
        "m/bad.jsonl": [b"[1]"],
        "m/processed/a.jsonl": [b"older"],
    }
    root = write_transcript_files(tmp_path / "logs", files)
    store_dir = tmp_path / "store"
    backup_dir = tmp_path / "aside"
    os.utime(tmp_path / "logs/m/processed/a.jsonl", (1, 1))
    original_contents = read_file_contents(tmp_path / "logs")

    def drain():
        return draining.drain_log_tree(spark, root, str(store_dir), str(backup_dir))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(draining, "archive_handled_files", None)
        drain()
    assert read_file_contents(tmp_path / "logs") == original_contents
    handled_files_df = session_store(spark, str(store_dir)).read("handled_files")
    assert dict(collect_sorted_tuples(handled_files_df, "file_name", "status")) == {
        **dict.fromkeys(["a.jsonl", "b.jsonl", "_c.jsonl"], "imported"),
        ".empty.jsonl": "empty",
        "bad.jsonl": "malformed",
    }

    assert (drain(), drain()) == ((0, 4), (0, 0))
    archived_files = {
        path.replace("/", "/processed/"): original_contents[path]
        for path in list(files)[:4]
    }
    assert read_file_contents(tmp_path / "logs") == {
        **archived_files,
        "m/bad.jsonl": b"[1]\n",
    }
    assert read_file_contents(backup_dir) == {"m/a.jsonl.1000000000": b"older\n"}


def test_directory_import_matches_table_import(spark, sample_data, tmp_path):
    lines = sorted(
        tuple(row.values()) for row in read_table_rows(sample_data, "log_lines")
    )
    files = {
        "/".join(key): [line[3] for line in group]
        for key, group in groupby(lines, lambda line: line[:2])
    }
    store_dir = str(tmp_path / "store")
    import_logs(spark, write_transcript_files(tmp_path / "logs", files), store_dir)

    existing_ids = {
        row["session_id"] for row in read_table_rows(sample_data, "agent_sessions")
    }
    imported_rows = collect_dicts(
        session_totals(open_session_tables(spark, store_dir)).drop("imported_at")
    )
    assert_same_rows(
        (row for row in imported_rows if row["session_id"] not in existing_ids),
        run_named_query_sql(sample_data, "import_logs").to_pylist(),
    )


def test_import_from_missing_directory_creates_empty_tables(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    assert import_logs(spark, str(tmp_path / "nowhere"), store_dir) == 0
    assert (
        import_logs(
            spark,
            write_transcript_files(tmp_path / "bare", {"m/notes.txt": []}),
            store_dir,
        )
        == 0
    )
    assert [table.count() for table in open_session_tables(spark, store_dir)] == [
        0,
        0,
        0,
        0,
    ]


def test_builds_skill_catalog_from_directory(spark, tmp_path):
    skill_files = {
        "namespaces/_shared/x/SKILL.md": b"hidden",
        "namespaces/.net/SKILL.md": b"hidden too",
        "global/a b/SKILL.md": b"one\r\ntwo\xff",
        "global/empty.md": b"",
        "namespaces/py/x/y/SKILL.md": "語".encode(),
        "namespaces/py/notes.md": b"no skill",
    }
    for path, content in skill_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    catalog_df = skill_catalog(read_skill_tree(spark, str(tmp_path)))
    assert collect_sorted_tuples(catalog_df, "full_name", "content") == [
        (".net", "hidden too"),
        ("_shared.x", "hidden"),
        ("a b", "one\ntwo\ufffd"),
        ("empty", ""),
        ("py.x.y", "語"),
    ]
    assert read_skill_tree(spark, str(tmp_path / "nowhere")).isEmpty()
    assert read_skill_tree(
        spark, write_transcript_files(tmp_path / "bare", {"notes.txt": []})
    ).isEmpty()


def test_recursive_listing_returns_each_file_once_at_any_depth(spark, tmp_path):
    paths = sorted("d/" * depth + name for depth in range(7) for name in (".a", "b 語"))
    root = write_transcript_files(tmp_path, dict.fromkeys(paths, []))
    (tmp_path / "d/empty").mkdir()
    assert (
        sorted(
            path
            for (path,) in collect_sorted_tuples(
                list_files_recursive(spark, open_folder(spark, root))
            )
        )
        == paths
    )
