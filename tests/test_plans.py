"""Physical plan checks for regressions that only matter at scale and that other tests would miss."""

import re

import pytest

from skillsift.queries.registry import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, settings, sample_data, capsys):
    """Return a function that explains a query's final step, with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(name):
        QUERIES[name](spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["session_metadata", "session_titles", "extract_skill_usages"]
)
def test_lines_are_parsed_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Window" not in plan


def test_large_table_sends_only_rejected_lines_to_python_udf(plan_of, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    plan = plan_of("session_titles")
    assert plan.count("from_json(") == plan.count("FileScan") == 1
    (python_node,) = (line for line in plan.splitlines() if "Python" in line)
    assert re.search(r"\[_parse_refused\(CASE WHEN \(+isnull\(value#", python_node)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = next(
        line
        for line in plan_of("project_candidates").splitlines()
        if "agent_sessions" in line
    )
    assert "GreaterThan(started_at" in scan and "GreaterThan(turn_count,3)" in scan
    assert "title" not in scan


@pytest.mark.parametrize(
    "name", ["project_intents", "project_top_tools", "file_outcomes"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == plan.count("Window [")
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "new_skill_candidates",
        "effective_skills",
        "rolling_session_summary",
        "merge_candidates",
        "skill_text_gaps",
    ],
)
def test_no_cartesian_joins_or_forced_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert "Cartesian" not in plan and "Broadcast" not in plan
