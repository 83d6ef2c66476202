import json

import pytest

from skillsift.plans.reporting import write_report
from tests.support import AS_OF, run_named_query_sql


def render_report_text(spark, data_dir, tmp_path):
    path = tmp_path / "new folder" / "report.json"
    write_report(spark, data_dir, data_dir, AS_OF, str(path))
    return path.read_text(encoding="utf-8")


def test_report_matches_query_results(spark, awkward_data, tmp_path):
    def get_ranked_rows(query_name, map_column=None):
        rows = (
            run_named_query_sql(awkward_data, query_name)
            .sort_by("rank_no")
            .drop_columns("rank_no")
            .to_pylist()
        )
        for row in rows if map_column else []:
            row[map_column] = dict(pair.values() for pair in row[map_column])
        return rows

    skills_by_namespace = {}
    catalog = run_named_query_sql(awkward_data, "skill_catalog").to_pylist()
    for skill in sorted(catalog, key=lambda skill: (skill["name"], skill["file_path"])):
        skills_by_namespace.setdefault(skill["namespace"], []).append(
            {"name": skill["name"], "content": skill["content"]}
        )

    text = render_report_text(spark, awkward_data, tmp_path)
    assert "修正" in text and "😀" in text
    assert json.loads(text) == {
        "analysis_period": "2025-06-01 ~ 2025-07-01",
        **run_named_query_sql(awkward_data, "session_summary").to_pylist()[0],
        "patterns": {
            "new_skill_candidates": get_ranked_rows(
                "new_skill_candidates", "top_tools"
            ),
            "improvement_candidates": get_ranked_rows("improvement_candidates"),
            "usage_stats": get_ranked_rows("skill_usage_stats"),
            "unused_skills": get_ranked_rows("unused_skills"),
            "tool_trends": get_ranked_rows("tool_trends"),
        },
        "current_skills": {
            "global": skills_by_namespace.pop(None),
            "namespaces": skills_by_namespace,
        },
        "recent_intents_sample": get_ranked_rows("recent_session_sample", "tools_used"),
    }


def test_empty_store_yields_empty_lists(spark, empty_data, tmp_path):
    report = json.loads(render_report_text(spark, empty_data, tmp_path))
    assert list(report["patterns"].values()) == [[]] * 5
    assert report["current_skills"] == {"global": [], "namespaces": {}}


def test_missing_store_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        render_report_text(spark, str(tmp_path / "nowhere"), tmp_path)
