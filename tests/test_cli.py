"""End-to-end CLI tests, from synthetic transcripts on disk to issue rows."""

import json

import pytest

from skillsift.cli import main
from tests.support import user_entry, write_transcript_files


@pytest.fixture
def run(spark, capsys):
    def run_command(command, exit_code=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *flags]) == exit_code
        return capsys.readouterr().out.strip()

    return run_command


def test_import_report_propose_and_file(run, empty_data, tmp_path):
    fields = {"cwd": "/work/docs", "timestamp": "2025-06-30T10:00:00Z"}
    logs_dir = write_transcript_files(
        tmp_path / "logs",
        {
            f"m/{n}.jsonl": [
                user_entry("translate the handbook", sessionId=f"s{n}", **fields)
            ]
            * 4
            for n in range(10)
        },
    )
    library_dir = write_transcript_files(
        tmp_path / "library", {"global/idle/SKILL.md": [b"Do nothing."]}
    )
    store_dir = tmp_path / "store"
    inputs = {"store": store_dir, "library": library_dir, "as_of": "2025-07-01T03:00"}

    assert run("import", logs=logs_dir, store=store_dir) == "10"
    run("check", store=store_dir, output=tmp_path / "offenders")
    run("report", **inputs, output=tmp_path / "report.json")
    report = json.loads((tmp_path / "report.json").read_text())
    assert [item["project"] for item in report["patterns"]["new_skill_candidates"]] == [
        "docs"
    ]

    assert run("propose", **inputs, output=tmp_path / "replies") == "2"
    filing_output = run(
        "file",
        replies=tmp_path / "replies",
        repo="o/r",
        tables=empty_data,
        output=tmp_path / "filed",
    )
    assert json.loads(filing_output)["created"] == 2

    nightly_output = run(
        "nightly",
        logs=logs_dir,
        library=library_dir,
        tables=empty_data,
        store=store_dir,
        output=tmp_path / "night",
    )
    assert json.loads(nightly_output)["status"] == "skipped"
    write_transcript_files(
        tmp_path / "logs",
        {"m/late.jsonl": [user_entry("again", sessionId="late", **fields)]},
    )
    assert run("import", logs=logs_dir, store=store_dir) == "1"
    assert "tables/agent_sessions/" in run("compact", store=store_dir)
    ids_dir = write_transcript_files(tmp_path / "ids", {"ids.txt": [b"late", b"never"]})
    assert "m/late.jsonl" in run("lookup", store=store_dir, ids=ids_dir)
    assert run("import", logs=logs_dir, store=store_dir) == "0"
    assert "rows_expired" in run("expire", store=store_dir, retention_days=1)


def test_commands_on_input_tables(run, awkward_data, tmp_path):
    run("adopt", tables=awkward_data, store=tmp_path / "store")
    assert "orphan" in run(
        "check", exit_code=1, store=tmp_path / "store", output=tmp_path / "offenders"
    )
    sync_output = run(
        "sync-links",
        tables=awkward_data,
        library=awkward_data,
        output=tmp_path / "links",
    )
    assert json.loads(sync_output)["create"] > 0
    assert "total_sessions" in run(
        "query", name="session_summary", tables=awkward_data, as_of="2025-06-15"
    )


def test_replies_option_requires_repo():
    with pytest.raises(SystemExit):
        main(["file", "--tables=t", "--output=o", "--replies=r"])
