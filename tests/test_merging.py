"""Tests for merging drafts into the skill library, using synthetic model replies."""

import json
from datetime import timedelta

from skillsift.plans.merging import merge_store
from skillsift.queries.proposals import merge_auto_proposals
from tests.support import AS_OF, collect_sorted_tuples, write_tables


def make_skill_draft(name, body=""):
    return f"---\nname: {name}\ndescription: d\n---\n{body}"


def make_reply_row(sequence_no, *proposals, repo="o/r"):
    """Build a reply row. Later replies get smaller IDs to verify ordering by timestamp."""
    items = [
        {
            "type": proposal_type,
            "priority": "low",
            "title": "t",
            "suggested_content": content,
        }
        | dict.fromkeys(["target_skill", "namespace"], target)
        for proposal_type, target, content in proposals
    ]
    return (
        -sequence_no,
        repo,
        "TRUE",
        AS_OF + timedelta(sequence_no),
        json.dumps({"proposals": items}),
    )


def test_drafts_merge_in_order_and_incrementally_across_runs(spark, tmp_path):
    original = make_skill_draft("deploy")
    improved = make_skill_draft("deploy", "better")
    replies = [
        make_reply_row(
            1, ("improvement", "deploy", original), ("improvement", "deploy", improved)
        ),
        make_reply_row(
            2,
            ("improvement", "deploy", improved),
            ("new_skill", "web", make_skill_draft("lint")),
        ),
        make_reply_row(
            3,
            ("new_skill", "web", make_skill_draft("lint", "again")),
            ("new_skill", "", original),
        ),
        make_reply_row(
            4,
            ("new_skill", "../x", original),
            ("improvement", "skill-manager", original),
        ),
        make_reply_row(
            5,
            ("improvement", "deploy", "text"),
            ("improvement", "deploy", improved),
            repo="o/s",
        ),
    ]
    library = [
        (f"global/{name}/SKILL.md", original, AS_OF)
        for name in ("deploy", "skill-manager")
    ]

    def run_merge(run_name):
        data_dir = write_tables(
            tmp_path / run_name, model_replies=replies, skill_files=library
        )
        return collect_sorted_tuples(
            merge_auto_proposals(spark, data_dir, str(tmp_path)).drop("repo")
        )

    deploy_path = "global/deploy/SKILL.md"
    lint_path = "namespaces/web/lint/SKILL.md"
    expected = [
        (-1, 1, "unchanged", deploy_path, None, False),
        (-1, 2, "merged", deploy_path, 1, True),
        (-2, 1, "unchanged", deploy_path, None, False),
        (-2, 2, "merged", lint_path, 1, True),
        (-3, 1, "exists", lint_path, None, False),
        (-3, 2, "exists", deploy_path, None, False),
        (-4, 1, "bad_target", None, None, False),
        (-4, 2, "bad_target", None, None, False),
        (-5, 1, "bad_draft", None, None, False),
        (-5, 2, "merged", deploy_path, 1, True),
    ]
    assert run_merge("first") == expected

    replies.append(
        make_reply_row(
            6,
            ("improvement", "deploy", original),
            ("new_skill", "web", make_skill_draft("lint")),
        )
    )
    expected[1] = (-1, 2, "merged", deploy_path, 1, False)
    expected += [
        (-6, 1, "merged", deploy_path, 2, True),
        (-6, 2, "exists", lint_path, None, False),
    ]
    assert run_merge("second") == expected
    current_files_df = merge_store(spark, f"{tmp_path}/merges").read("current_files")
    assert collect_sorted_tuples(current_files_df, "repo", "content") == [
        ("o/r", original),
        ("o/r", make_skill_draft("lint")),
        ("o/s", improved),
    ]
