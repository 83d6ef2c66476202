"""Test the proposal filing job using synthetic model replies."""

import json

import pytest

from skillsift.plans.filing import FilingCounts, file_proposals, filing_store
from skillsift.proposals.issues import IssueStyle
from skillsift.queries.proposals import parse_model_replies, validate_proposals
from tests.support import AS_OF, create_df, collect_sorted_tuples

ISSUE_BODY = """\
## Add x

**Type**: `new_skill` | **Priority**: `high`

**Namespace**: `py`

### Description

Why.

### Evidence



### Suggested SKILL.md

```markdown
# x
```

---
*Generated by bot*"""


def test_filing_is_idempotent_and_applies_issue_style(spark, tmp_path):
    base_proposal = {
        "type": "new_skill",
        "priority": "high",
        "title": "Add x",
        "description": "Why.",
    }
    proposals = [
        base_proposal | {"namespace": "py", "suggested_content": "# x"},
        base_proposal | {"title": "Open"},
        7,
    ]
    replies_df = create_df(
        spark,
        "model_replies",
        [
            (
                1,
                "git@host:o/r.git",
                "True",
                AS_OF,
                json.dumps({"proposals": proposals}),
            ),
            (2, "o/r", None, AS_OF, "Sorry, no."),
        ],
    )
    tracker_df = create_df(
        spark,
        "tracker_items",
        [(1, "o/r", "issue", "open", "Bot: Open", ["bot"], AS_OF, None, None)],
    )
    root = str(tmp_path)
    style = IssueStyle(title_prefix="Bot: ", label="bot")

    assert file_proposals(replies_df, tracker_df, root, style) == FilingCounts(
        2, created=1, skipped=1, quarantined=2
    )
    assert file_proposals(replies_df, tracker_df, root, style) == FilingCounts()

    store = filing_store(spark, root)
    assert collect_sorted_tuples(store.read("issues")) == [
        (1, 1, "o/r", "Bot: Add x", "bot,new_skill,high", "pr", ISSUE_BODY)
    ]
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (1, 3, "not_object", "7"),
        (2, None, "no_json_object", "Sorry, no."),
    ]


@pytest.mark.parametrize(
    ("query", "side_table", "is_bad"),
    [
        (parse_model_replies, "unreadable_replies", "reply_form = 'error'"),
        (validate_proposals, "rejected_proposals", "problem IS NOT NULL"),
    ],
)
def test_invalid_records_are_quarantined(
    spark, awkward_data, tmp_path, query, side_table, is_bad
):
    invalid_ids = collect_sorted_tuples(
        query(spark, awkward_data, str(tmp_path)).where(is_bad), "reply_id"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/{side_table}.parquet").where(
        "reason IS NOT NULL"
    )
    assert (
        invalid_ids and collect_sorted_tuples(quarantined_df, "reply_id") == invalid_ids
    )
