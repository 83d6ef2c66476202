"""Query tests on small synthetic tables with hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from skillsift.queries.registry import all_queries
from tests.support import (
    AS_OF,
    CUTOFF,
    build_log_tables,
    session,
    collect_sorted_tuples,
    write_tables,
)

QUERIES = all_queries()
REQUEST = "a request of some length"


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner for them."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return lambda name, *columns: collect_sorted_tuples(
            QUERIES[name](spark, data_dir), *columns
        )

    return make_query_runner


def make_skill_rows(*paths):
    return [(path, "", AS_OF) for path in paths]


def make_reply_rows(*proposals):
    items = [
        {"priority": "low", "title": "t", "type": "split", **fields}
        for fields in proposals
    ]
    return [(1, "o/r", None, AS_OF, json.dumps({"proposals": items}))]


def item(item_id, title, days_to_close=None, close_reason=None):
    state, closed_at = (
        ("open", None)
        if days_to_close is None
        else ("closed", CUTOFF + timedelta(days_to_close))
    )
    labels = ["low", "advisor", "split"]
    return (
        item_id,
        "o/r",
        "issue",
        state,
        f"[Advisor] {title}",
        labels,
        CUTOFF,
        closed_at,
        close_reason,
    )


def test_recency_cutoff_is_exclusive(ask):
    start_times = [
        CUTOFF,
        CUTOFF + timedelta(microseconds=1),
        AS_OF + timedelta(days=9),
        None,
    ]
    run = ask(
        agent_sessions=[
            session(f"s{n}", f"/p{n}", start) for n, start in enumerate(start_times)
        ]
    )
    assert run("session_summary") == [(2, 2, 1)]
    assert run("recent_skillless_sessions", "session_id") == [("s1",), ("s2",)]
    assert run("recent_session_sample", "rank_no", "session_id") == [
        (1, "s2"),
        (2, "s1"),
    ]


def test_top_n_breaks_ties_by_name_and_candidates_without_intents_leave_rank_gaps(ask):
    session_projects = [
        (f"p{n:02d}-{k}", f"/work/p{n:02d}") for n in range(26) for k in range(2)
    ]
    run = ask(
        agent_sessions=[session(*pair) for pair in session_projects],
        user_intents=[
            (id_, 1, REQUEST, None) for id_ in ("p00-0", "p02-1", "p19-0", "p20-0")
        ],
        tool_usages=[(id_, f"tool{id_[-1]}", 1) for id_, _ in session_projects],
    )
    assert {name for (name,) in run("project_candidates", "project_name")} == {
        f"p{n:02d}" for n in range(20)
    }
    assert run("new_skill_candidates", "project", "rank_no") == [
        ("p00", 1),
        ("p02", 3),
        ("p19", 20),
    ]
    assert max(run("tool_trends", "rank_no", "project", "tool_name")) == (
        50,
        "/work/p24",
        "tool1",
    )


def test_project_match_is_case_insensitive_and_treats_underscore_as_wildcard(ask):
    paths = ["/a/quill_api", "/a/quill_api", "/b/Quill-API", "quill_api", "/c/quillapi"]
    run = ask(
        agent_sessions=[session(f"s{n}", path) for n, path in enumerate(paths)],
        user_intents=[
            (f"s{n}", turn, REQUEST, None) for n in range(5) for turn in (3, 4)
        ],
        tool_usages=[(f"s{n}", "Read", 10**n) for n in range(5)],
    )
    assert run("project_path_matches", "project", "relation") == [
        ("/a/quill_api", "both"),
        ("/b/Quill-API", "pattern_only"),
        ("quill_api", "name_only"),
    ]
    assert run("project_intents", "session_id", "turn_index") == [
        ("s0", 3),
        ("s1", 3),
        ("s2", 3),
    ]
    assert run("project_top_tools", "total_uses") == [(111,)]


def test_skill_usage_queries(ask):
    turn_counts = [1, 2, 2, 4, 9]
    run = ask(
        agent_sessions=[
            session(f"s{n}", turns=count) for n, count in enumerate(turn_counts)
        ],
        skill_usages=[
            *((f"s{n}", "a", 2) for n in range(4)),
            *((f"s{n}", "web.b", 1) for n in range(5)),
            ("s4", " /C", 1),
        ],
        skill_files=make_skill_rows(
            "global/a.md", "global/c/SKILL.md", "namespaces/web/b/SKILL.md"
        ),
        installed_skills=[
            (m, None, "c", "/x/skill-library/global/c") for m in ("m1", "m2")
        ],
    )
    assert run("improvement_candidates", "skill_name", "avg_turns", "max_turns") == [
        (" /C", 9.0, 9),
        ("a", 2.3, 4),
        ("web.b", 3.6, 9),
    ]
    assert run("skill_usage_stats") == [
        (1, "a", 8, 4),
        (2, "web.b", 5, 5),
        (3, " /C", 1, 1),
    ]
    assert run("unused_skills") == [(1, "b"), (2, "c")]
    assert run("misnamed_skill_calls") == [(" /C", "c", 1, True)]
    assert run("retirement_impact") == [("global/c/SKILL.md", "c", "never_used", 2, 2)]
    assert run(
        "merge_candidates", "skill_a", "skill_b", "together", "always_together"
    ) == [
        (" /C", "web.b", 1, False),
        ("a", "web.b", 4, True),
    ]


def test_correction_rates_exclude_false_positives_and_first_request(ask):
    labels_by_text = {
        "No problem, thanks": 0,
        "Stop the dev server": 0,
        "wait for the build": 0,
        "no-op commit please": 0,
        "that's wrong": 1,
        "revert that": 1,
        "No, the other file": 1,
        "no": 1,
        "違う、そこじゃない": 1,
    }
    run = ask(
        agent_sessions=[session(text) for text in [*labels_by_text, "lone"]],
        skill_usages=[(text, text, 1) for text in [*labels_by_text, "lone"]],
        user_intents=[
            *(
                (text, 2, "undo the migration", None)
                for text in [*labels_by_text, "lone"]
            ),
            *((text, 5, text, None) for text in labels_by_text),
        ],
    )
    rates = run("skill_correction_rates", "skill_name", "follow_ups", "corrections")
    assert set(rates) == {(text, 1, label) for text, label in labels_by_text.items()}


def test_frequent_skill_sets_and_split_candidates(ask):
    first_requests = [
        "fix the build",
        "Fix the build now",
        "write release notes",
        "write the release notes",
    ]
    run = ask(
        agent_sessions=[session(f"s{n}") for n in range(4)],
        skill_usages=[
            (f"s{n}", s, 1)
            for n, skills in enumerate(["abc", "abc", "ab", "a"])
            for s in skills
        ],
        user_intents=[
            (f"s{n}", 2, text, None) for n, text in enumerate(first_requests)
        ],
    )
    skill_sets = run("skill_bundles", "skills", "session_count", "is_closed")
    assert {"".join(names): tuple(rest) for names, *rest in skill_sets} == {
        "ab": (3, True),
        "ac": (2, False),
        "bc": (2, False),
        "abc": (2, True),
    }
    split_candidates = run(
        "split_candidates", "skill_name", "purpose_count", "is_candidate"
    )
    assert split_candidates == [("a", 2, True), ("b", 1, False), ("c", 1, False)]


def test_proposal_fact_check_outcomes_and_refiling(ask):
    targets = [None, "skill-manager", "nobody", "used", "idle"]
    run = ask(
        agent_sessions=[session("s")],
        skill_usages=[("s", "web.used", 1)],
        skill_files=make_skill_rows("namespaces/web/used/SKILL.md", "global/idle.md"),
        model_replies=make_reply_rows(
            *({"target_skill": target} for target in targets),
            {"type": "deprecate", "target_skill": "used", "title": "again"},
            {"type": "deprecate", "target_skill": "idle", "title": "open"},
        ),
        tracker_items=[
            *[item(1, "again", 1, "accepted")] * 2,
            item(2, "again", 2, "declined"),
            item(3, "open", 5, "declined"),
            item(4, "other", 50),
            item(5, "open"),
        ],
    )
    assert [
        verdict for _, verdict in run("proposal_fact_check", "proposal_no", "verdict")
    ] == [
        *(
            "no_target",
            "management_skill",
            "unknown_skill",
            "supported",
            "no_recent_use",
        ),
        *("still_used", "supported"),
    ]
    assert run("proposal_outcomes") == [("split", "low", 5, 1, 1, 2, 3.5 * 24)]
    refiled = run("refiled_closed_proposals", "proposal_no", "item_id", "close_reason")
    assert refiled == [(6, 2, "declined")]


def test_tool_failure_rates_deduplicate_resent_calls(ask):
    def make_log_entry(entry_type, *blocks):
        return {
            "type": entry_type,
            "sessionId": "s",
            "message": {"content": list(blocks)},
        }

    lines = [
        make_log_entry(
            "assistant",
            *({"type": "tool_use", "name": "Bash", "id": id_} for id_ in "xyz"),
        ),
        make_log_entry(
            "user", {"type": "tool_result", "tool_use_id": "x", "is_error": True}
        ),
        make_log_entry("user", {"type": "tool_result", "tool_use_id": "y"}),
    ]
    run = ask(**build_log_tables({"m/a.jsonl": lines[:2], "m/b.jsonl": lines}))
    assert run("tool_failure_rates") == [("Bash", 3, 2, 1, 0.5)]
