"""Boundary tests for queries using synthetic input and hand-computed expected rows."""

import json
from datetime import datetime, timedelta

import pytest

from skillsift.queries.registry import all_queries
from tests.support import (
    AS_OF,
    CUTOFF,
    call,
    build_log_tables,
    session,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
YESTERDAY = AS_OF - DAY

DEPLOY = "global/deploy/SKILL.md"
LINT = "namespaces/py/lint/SKILL.md"
FLAT = "global/lint.md"
SKILL_LIBRARY_ROWS = [(path, "text", AS_OF) for path in (DEPLOY, LINT)]
INSTALLED_SKILL_ROWS = [
    ("m1", None, "renamed", "/x/skill-library/global/deploy"),
    ("m1", "/work/app", "gone", "/x/skill-library/y/skill-library/global/deploy"),
    ("m1", "/work/app", "py.lint", None),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        return collect_sorted_tuples(
            all_queries()[query_name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def make_reply_row(reply_id, *titles, auto_mode=None):
    proposals = [
        {"type": "new_skill", "priority": "low", "title": title} for title in titles
    ]
    return reply_id, "o/r", auto_mode, AS_OF, json.dumps({"proposals": proposals})


def make_open_issue_row(number, title):
    return (
        number,
        "o/r",
        "issue",
        "open",
        f"[Advisor] {title}",
        ["advisor"],
        AS_OF,
        None,
        None,
    )


def test_scan_log_tree(result):
    skipped_paths = [
        "m/a.JSONL",
        "m/old/a.jsonl",
        "m/processed/a.jsonl",
        "processed/a.jsonl",
    ]
    pending_files = {"m/a.jsonl": [b"", "é".encode()], "m/B.jsonl": []}
    logs = build_log_tables(pending_files | dict.fromkeys(skipped_paths, []))
    assert result(
        "scan_log_tree", "status", "visit_no", "line_count", "byte_count", **logs
    ) == [
        *[("archived", None, 0, 0)] * 2,
        *[("ignored", None, 0, 0)] * 2,
        ("pending", 1, 0, 0),
        ("pending", 2, 2, 2),
    ]


def test_latest_snapshot(result):
    files = [
        ("a_b", "a_b_20240229_235959.jsonl", AS_OF),
        ("a_b", "a_b_20240101_000000.jsonl", AS_OF),
        ("a_b", "newer.txt", AS_OF + DAY),
        ("c", "c_20250229_000000.jsonl", AS_OF),
    ]
    assert result(
        "latest_snapshot", "machine", "file_count", "named_time", log_files=files
    ) == [
        ("a_b", 2, datetime(2024, 2, 29, 23, 59, 59)),
        ("c", 1, None),
    ]


def test_discarded_snapshot_losses(result):
    files = {
        "m/a.jsonl": [user_entry("", sessionId="new")],
        "m/b.jsonl": [
            user_entry("", sessionId="new"),
            call("Skill", "deploy"),
            user_entry(""),
            user_entry(""),
        ],
        "m/c.jsonl": [user_entry("", sessionId="old")],
    }
    tables = build_log_tables(files) | {"agent_sessions": [session("old")]}
    assert result("discarded_snapshot_losses", **tables) == [
        ("new", "file", 1, 1, 2, 1, True),
        ("old", "store", 1, 5, 0, 0, False),
    ]


def test_resumed_session_chains(result):
    files = {
        f"m/{ids}.jsonl": [{"sessionId": id_} for id_ in ["", *ids]]
        for ids in ("cb", "ba", "z")
    }
    assert result("resumed_session_chains", **build_log_tables(files)) == [
        ("a", "a", 3, 1, False),
        ("b", "a", 3, 2, True),
        ("c", "a", 3, 1, True),
    ]


def test_entry_schema_profile(result):
    line = b'{"type": "user", "type": 1, "message": {"a": null, "A": {"deep": 1}}}'
    assert result(
        "entry_schema_profile", **build_log_tables({"m/a.jsonl": [line, line]})
    ) == [
        ("", "message", "object", 2, 1),
        ("", "message.A", "object", 2, 1),
        ("", "message.a", "null", 2, 1),
        ("", "type", "number", 2, 1),
    ]


def test_late_session_arrivals(result):
    delays = [-SECOND, 48 * HOUR, 48 * HOUR + SECOND, 30 * DAY - SECOND, 30 * DAY]
    start_times = [None, *(AS_OF - delay for delay in delays)]
    sessions = [session(str(start), started_at=start) for start in start_times]
    assert result("late_session_arrivals", agent_sessions=sessions) == [
        (AS_OF.date(), 6, 1, 1, 3, 1, 30 * 86_400)
    ]


def test_data_sufficiency(result):
    sessions = [session(str(n), "/work/app" if n else None) for n in range(10)]
    sessions.append(session("edge", "/old/", CUTOFF, machine="m2"))
    assert result("data_sufficiency", agent_sessions=sessions) == [
        ("all", "", 10, True),
        ("machine", "m1", 10, True),
        ("machine", "m2", 0, False),
        ("project", "", 0, False),
        ("project", "app", 9, False),
    ]


def test_tool_profile(result):
    usages = [
        ("half", "Bash", 1),
        ("half", "edit", 1),
        ("most", "Edit", 3),
        ("none", "Bash", 0),
    ]
    sessions = [session(id_, id_) for id_ in ("half", "most", "none")]
    assert result("tool_profile", agent_sessions=sessions, tool_usages=usages) == [
        ("half", "Bash", 1, 0.5, False),
        ("half", "edit", 1, 0.5, False),
        ("most", "Edit", 3, 1.0, True),
        ("none", "Bash", 0, None, False),
    ]


def test_improvement_ranked(result):
    turns = {"deploy": 9, "lint": 9, "other": 2, "skill-manager": 1}
    assert result(
        "improvement_ranked",
        agent_sessions=[session(name, turns=count) for name, count in turns.items()],
        skill_usages=[(name, name, 1) for name in turns],
        skill_files=SKILL_LIBRARY_ROWS,
    ) == [
        ("deploy", 9.0, 1, 0.5, DEPLOY, 4, "low"),
        ("lint", 9.0, 1, 0.5, LINT, 4, "low"),
        ("other", 2.0, 1, 0.0, None, None, "low"),
    ]


def test_deprecate_candidates(result):
    start_times = {"edge": CUTOFF, "undated": None, "recent": CUTOFF + SECOND}
    usages = {"edge": "deploy", "undated": "deploy", "recent": "lint", "orphan": "idle"}
    assert result(
        "deprecate_candidates",
        agent_sessions=[
            session(id_, started_at=start) for id_, start in start_times.items()
        ],
        skill_usages=[(*usage, 1) for usage in usages.items()],
        skill_files=[*SKILL_LIBRARY_ROWS, ("global/idle.md", "", AS_OF)],
    ) == [
        (DEPLOY, "deploy", 2, CUTOFF, "lapsed"),
        ("global/idle.md", "idle", 0, None, "never_used"),
    ]


def test_skill_change_effect(result):
    offsets = [-30 * DAY - SECOND, -30 * DAY, -SECOND, 0 * DAY, 30 * DAY]
    assert result(
        "skill_change_effect",
        agent_sessions=[
            session(str(n), None, AS_OF + offset, n) for n, offset in enumerate(offsets)
        ],
        skill_usages=[
            (str(n), name, 1) for n in range(5) for name in ("deploy", "lint")
        ],
        skill_files=SKILL_LIBRARY_ROWS,
    ) == [
        (DEPLOY, "deploy", AS_OF, 2, 1, 1.5, 3.0),
        (LINT, "py.lint", AS_OF, 0, 0, None, None),
    ]


def test_catalog_names(result):
    assert result(
        "catalog_names", skill_files=[(LINT, "", AS_OF), (FLAT, "", AS_OF)]
    ) == [
        ("lint", 2, True, FLAT),
        ("py.lint", 1, True, LINT),
    ]


def test_registration_status(result):
    tables = {
        "skill_files": SKILL_LIBRARY_ROWS,
        "installed_skills": INSTALLED_SKILL_ROWS,
    }
    assert result(
        "registration_status", "status", "skill_name", "file_path", **tables
    ) == [
        ("dangling", "gone", None),
        ("not_installed", "py.lint", LINT),
        ("registered", "renamed", DEPLOY),
        ("unregistered", "py.lint", None),
    ]


def test_checkout_status(result):
    assert result(
        "checkout_status",
        project_checkouts=[("m1", "/work/app", None), ("m1", "/work/app/", [])],
        installed_skills=INSTALLED_SKILL_ROWS,
        skill_files=SKILL_LIBRARY_ROWS,
        agent_sessions=[session("s")],
        log_files=[("m1", "processed/a.txt", AS_OF)],
    ) == [
        ("m1", "/work/app", 1, 0, 1, 1, AS_OF, YESTERDAY),
        ("m1", "/work/app/", 1, 0, 0, 0, AS_OF, None),
    ]


def test_unregistered_skills_in_use(result):
    names = ["lint", "py.lint", "skill-manager", "Deploy", "renamed"]
    assert result(
        "unregistered_skills_in_use",
        agent_sessions=[session("s"), session("edge", started_at=CUTOFF)],
        skill_usages=[(id_, name, 2) for id_ in ("s", "edge") for name in names],
        installed_skills=INSTALLED_SKILL_ROWS,
        skill_files=SKILL_LIBRARY_ROWS,
    ) == [("Deploy", 1, 2, 1, YESTERDAY, 0), ("renamed", 1, 2, 1, YESTERDAY, 1)]


def test_namespace_adoption(result):
    declared_namespaces = {
        "both": ["py", "py", None],
        "bare": ["py", "Py"],
        "silent": None,
    }
    assert result(
        "namespace_adoption",
        project_checkouts=[
            ("m1", *checkout) for checkout in declared_namespaces.items()
        ],
        agent_sessions=[session(id_, id_) for id_ in [*declared_namespaces, "stray"]],
        skill_usages=[(id_, "py.lint", 1) for id_ in ("both", "silent", "stray")]
        + [("bare", "lint", 1)],
        skill_files=SKILL_LIBRARY_ROWS,
    ) == [("Py", 0, 0, 1, 0), ("py", 1, 1, 1, 1)]


def test_repeated_intents(result):
    intent_rows = [
        ("a", 1, "fix the bug"),
        ("a", 3, "Bug: fix the"),
        ("b", 3, "the bug, fix"),
    ]
    intent_rows += [
        ("c", 4, "fix the bug"),
        ("short", 1, "fix the bug"),
        ("c", 1, " fix a bugs "),
    ]
    assert result(
        "repeated_intents",
        agent_sessions=[
            *(session(id_, turns=4) for id_ in "abc"),
            session("short", turns=3),
        ],
        user_intents=[(*row, None) for row in intent_rows],
    ) == [("app", "bug fix the", 2, "medium", "Bug: fix the", YESTERDAY)]


def test_uncovered_intents(result):
    contents = ["rotate keys safely", "safely", *[""] * 8]
    texts = ["KEYS: rotate them", "rotate, rotate safely", "drive safely"]
    assert result(
        "uncovered_intents",
        "turn_index",
        "best_overlap",
        agent_sessions=[session("s")],
        user_intents=[("s", turn, text, None) for turn, text in enumerate(texts, 1)],
        skill_files=[
            (f"global/{n}.md", content, AS_OF) for n, content in enumerate(contents)
        ],
    ) == [(2, 1), (3, 0)]


def test_reworded_proposals(result):
    assert result(
        "reworded_proposals",
        "proposal_no",
        "similarity",
        model_replies=[
            make_reply_row(
                1, "a b c d e f g h i j", "G f e d c b a", "a b c d e f", "?!"
            )
        ],
        tracker_items=[
            make_open_issue_row(1, "a b c d e f g h i j"),
            make_open_issue_row(2, "!"),
        ],
    ) == [(2, 0.7)]


def test_proposal_run_counts(result):
    replies = [
        make_reply_row(1, "new", "new", "open", None, auto_mode="TRUE"),
        make_reply_row(2),
    ]
    replies.append((3, "o/r", None, AS_OF, "no JSON"))
    tables = {
        "model_replies": replies,
        "tracker_items": [make_open_issue_row(1, "open")],
    }
    assert result("proposal_run_counts", **tables) == [
        (1, "o/r", "applied", 2, 1, 1, 2),
        (2, "o/r", "nothing_proposed", 0, 0, 0, 0),
        (3, "o/r", "error", 0, 0, 0, 0),
    ]


def test_stream_skill_usage_windows(result):
    windows = result(
        "stream_skill_usage_windows",
        "window_end",
        "avg_turns",
        agent_sessions=[
            session("at", None, AS_OF, 2),
            session("after", None, AS_OF + SECOND, 5),
        ],
        skill_usages=[("at", "deploy", 1), ("after", "deploy", 1)],
    )
    assert dict(windows) == {
        AS_OF + n * DAY: {0: 2, 30: 5}.get(n, 3.5) for n in range(31)
    }
