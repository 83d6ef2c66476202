"""Tests for proposal generation using synthetic requests and a stub language model script."""

import json
import sys

import pytest

from skillsift.library.front_matter import check_front_matter
from skillsift.plans import advising, nightly
from skillsift.plans.advising import Advisor
from skillsift.plans.filing import file_proposals, filing_store
from skillsift.proposals.language_model import command_model
from skillsift.proposals.replies import PROPOSAL_TYPES
from skillsift.queries import inputs, proposals
from skillsift.sources.session_store import clone_session_tables
from skillsift.sources.tables import read_table
from skillsift.sources.trees import read_reply_files
from tests.support import (
    AS_OF,
    CUTOFF,
    build_log_tables,
    collect_dicts,
    session,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

ECHO_MODEL_SCRIPT = """
import json, sys
data = json.loads(sys.stdin.read().partition("\\n\\n")[2])
kind = "deprecate" if "patterns" in data else "improvement" if "definition" in data else "new_skill"
evidence = data["analysis_period"] if "patterns" in data else data["intents"][0]
title = f"{kind} {data.get('subject', 'overview')}"
proposal = {"type": kind, "priority": "low", "title": title, "evidence": evidence}
print("```json", json.dumps({"proposals": [proposal, "junk"]}), "```", sep="\\n")
"""

DEPLOY_SKILL_TEXT = """\
---
name: deploy
- not a step, maybe
---
1. Build the image.
2. Fix problems as needed.
3. Build the image.
"""


@pytest.fixture(scope="module")
def team(tmp_path_factory):
    """Write three long sessions using one skill, twelve short using another, and two using none."""
    requests = {
        **{f"long{n}": f"build the image, rollback{'!' * n}" for n in range(3)},
        **{f"short{n}": "tidy the changelog" for n in range(12)},
        **{f"bare{n}": "translate the handbook" for n in range(2)},
    }
    return write_tables(
        tmp_path_factory.mktemp("team"),
        **build_log_tables(
            {"m/new.jsonl": [user_entry("hello", sessionId="new")]}, CUTOFF
        ),
        agent_sessions=[
            session(id_, turns=40 if "long" in id_ else 4) for id_ in requests
        ],
        skill_usages=[
            (id_, "deploy" if "long" in id_ else "tidy", 1)
            for id_ in requests
            if "bare" not in id_
        ],
        user_intents=[(id_, 1, text, None) for id_, text in requests.items()],
        skill_files=[
            ("global/deploy.md", DEPLOY_SKILL_TEXT, AS_OF),
            ("global/tidy.md", "Tidy up, maybe.", AS_OF),
        ],
    )


@pytest.fixture
def model():
    return command_model([sys.executable, "-c", ECHO_MODEL_SCRIPT])


def test_filing_job_accepts_all_rule_based_proposals(
    spark, larger_data, empty_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(advising, "PROPOSALS_PER_DOCUMENT", 20)
    proposal_rows = collect_sorted_tuples(
        proposals.rule_based_proposals(spark, larger_data, str(tmp_path)),
        "proposal_type",
    )
    assert {proposal_type for (proposal_type,) in proposal_rows} == set(PROPOSAL_TYPES)
    replies_df = read_reply_files(spark, str(tmp_path / "proposals"), "host:o/r")
    assert replies_df.count() == -(-len(proposal_rows) // 20)
    counts = file_proposals(
        replies_df,
        read_table(spark, empty_data, "tracker_items"),
        str(tmp_path / "filed"),
    )
    assert (counts.created, counts.quarantined) == (len(proposal_rows), 0)


def test_insufficient_data_produces_no_proposals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        agent_sessions=[session(f"s{n}") for n in range(9)],
        skill_files=[("global/unused.md", "", AS_OF)],
    )
    assert proposals.rule_based_proposals(spark, data_dir, str(tmp_path)).isEmpty()
    document = json.loads((tmp_path / "proposals/empty.json").read_text())
    assert document["proposals"] == [] and "Too little data" in document["summary"]
    assert proposals.build_model_requests(spark, data_dir).isEmpty()


def test_drafts_one_skill_per_request_group_with_name_and_namespace(spark, tmp_path):
    requests = {
        "a1": "Translate the handbook into Dutch",
        "a2": "Translate the handbook into Dutch",
        "a3": "translate the handbook into Dutch now",
        "b1": "rotate the\nsigning keys",
        "b2": "rotate the signing keys!",
    }
    data_dir = write_tables(
        tmp_path / "data",
        agent_sessions=[
            session(id_, f"/work/{id_[0]}") for id_ in [*requests, *"vwxyz"]
        ],
        user_intents=[
            (id_, turn, text, None)
            for id_, request in requests.items()
            for turn, text in ((2, request), (3, "go ahead with the second option"))
        ],
        tool_usages=[
            ("a1", "Edit", 5),
            ("a2", "Read", 2),
            ("b1", "vault", 1),
            ("b2", "Bash", 1),
        ],
        project_checkouts=[("m1", "/work/a", ["docs"])],
        skill_files=[
            (f"global/rotate-keys{suffix}.md", "", AS_OF) for suffix in ("", "-1")
        ],
    )
    drafts_df = proposals.draft_new_skills(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(drafts_df.drop("group_id", "content")) == [
        (2, "medium", "global", requests["b1"], ["Bash", "vault"], "rotate-keys-2"),
        (3, "high", "docs", requests["a1"], ["Edit", "Read"], "translate-handbook"),
    ]
    headers = collect_sorted_tuples(
        check_front_matter(drafts_df), "status", "declared_name", "skill_name"
    )
    assert all(
        status == "ok" and declared == name for status, declared, name in headers
    )
    steps = []
    for request, tools, content in collect_sorted_tuples(
        drafts_df, "typical_request", "top_tools", "content"
    ):
        steps.append({line[3:] for line in content.splitlines() if line[:1].isdigit()})
        assert request in content
        assert all(word in " ".join(steps[-1]) for word in [*tools, *request.split()])
    assert not steps[0] & steps[1]

    (document,) = (
        json.loads(path.read_text()) for path in (tmp_path / "proposals").glob("part-*")
    )
    assert sorted(proposal["namespace"] for proposal in document["proposals"]) == [
        "docs",
        "global",
    ]
    stock_replies_df = spark.read.parquet(str(tmp_path / "stock_replies.parquet"))
    assert collect_sorted_tuples(stock_replies_df, "typical_request") == [
        ("go ahead with the second option",)
    ]


def test_write_requests_is_idempotent_and_covers_all_proposal_types(
    spark, team, tmp_path
):
    request_inputs = inputs.activity(spark, team, AS_OF), inputs.load_catalog(
        spark, team
    )
    first_run, second_run = (
        collect_dicts(advising.write_requests(*request_inputs, str(tmp_path)))
        for _ in range(2)
    )
    assert len(first_run) == len(second_run) == 4
    (overview,) = (
        request for request in first_run if request["request_kind"] == "overview"
    )
    assert json.loads(overview["input"])["total_sessions"] == 17
    assert all(
        f"{proposal_type}, for" in overview["instructions"]
        for proposal_type in PROPOSAL_TYPES
    )


def test_review_ranks_all_missing_steps_and_excludes_stock_replies(spark, tmp_path):
    missing_steps = [
        "purge caches",
        "rotate secrets",
        "warm replicas",
        "notify support",
        "freeze merges",
    ]
    missing_steps += ["snapshot volumes", "drain connections"]
    noise = [
        "what does it do afterwards",
        "2198 8224 2198",
        "build the image",
        "try that once more",
    ]
    long_ids = [f"long{n}" for n in range(3)]
    short_ids = [f"short{n}" for n in range(9)]
    intent_rows = [
        (id_, turn, text, None)
        for id_ in long_ids[:2]
        for turn, text in enumerate(missing_steps + noise, 1)
    ]
    intent_rows += [(long_ids[2], 1, "please warm replicas", None)]
    intent_rows += [(id_, 99, "show me the plan", None) for id_ in long_ids + short_ids]
    data_dir = write_tables(
        tmp_path,
        agent_sessions=[
            session(id_, turns=400 if id_ in long_ids else 100)
            for id_ in long_ids + short_ids
        ],
        skill_usages=[
            (id_, "deploy" if id_ in long_ids else "tidy", 1)
            for id_ in long_ids + short_ids
        ],
        user_intents=intent_rows,
        skill_files=[("global/deploy.md", DEPLOY_SKILL_TEXT, AS_OF)],
    )
    findings_df = proposals.review_skill_instructions(spark, data_dir).where(
        "finding = 'missing_step'"
    )
    expected = ["please warm replicas", *sorted(set(missing_steps) - {"warm replicas"})]
    assert collect_sorted_tuples(findings_df, "rank_no", "evidence") == list(
        enumerate(expected, 1)
    )


def test_review_detects_vague_repeated_and_missing_steps(spark, team, model):
    findings_df = proposals.review_skill_instructions(spark, team, model=model)
    assert collect_sorted_tuples(
        findings_df, "skill_name", "finding", "line_no", "evidence"
    ) == [
        ("deploy", "missing_step", None, "build the image, rollback"),
        ("deploy", "model_advice", None, "build the image, rollback"),
        ("deploy", "repeated_step", 5, "Build the image."),
        ("deploy", "vague_step", 6, "Fix problems as needed."),
    ]


@pytest.mark.parametrize(
    "query", [proposals.draft_new_skills, proposals.review_skill_instructions]
)
def test_returns_no_advice_without_sessions(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()


def test_failed_nightly_run_is_retried_on_request(
    spark, team, model, tmp_path, monkeypatch
):
    store = clone_session_tables(spark, team, str(tmp_path / "store"))
    folders = nightly.NightlyFolders(team, team, team, store.root, str(tmp_path))

    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(nightly, "write_report", raise_disk_full)
        nightly.run_nightly(spark, AS_OF, folders)
    advisor = Advisor(model, "host:o/r", auto_mode=True)
    nightly.run_nightly(
        spark, AS_OF, folders, advisor=advisor, make_up_for_failure=True
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(nightly, "import_logs", raise_disk_full)
        nightly.run_nightly(spark, AS_OF, folders)
    nightly.run_nightly(spark, AS_OF, folders, advisor=advisor)

    runs_df = nightly.read_run_log(spark, folders.output)
    assert collect_sorted_tuples(
        runs_df, "run_no", "new_sessions", "status", "error"
    ) == [
        (1, 1, "failed", "OSError: disk full"),
        (2, 0, "analysed", None),
        (3, None, "failed", "OSError: disk full"),
        (4, 0, "skipped", None),
    ]
    issues_df = filing_store(spark, f"{tmp_path}/filing").read("issues")
    assert collect_sorted_tuples(issues_df, "repo", "issue_title", "route") == [
        ("o/r", "[Advisor] deprecate overview", "issue"),
        ("o/r", "[Advisor] improvement deploy", "pr"),
        ("o/r", "[Advisor] improvement tidy", "pr"),
        ("o/r", "[Advisor] new_skill app", "pr"),
    ]
