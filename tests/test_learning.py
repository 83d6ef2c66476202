"""Test that ML models give consistent output on any input and beat baselines at realistic scale."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from skillsift.learning.expected_turns import predict_turn_counts
from skillsift.learning.suggestions import suggest_skills
from skillsift.queries import learning
from skillsift.queries.inputs import activity
from tests.support import (
    AS_OF,
    CUTOFF,
    collect_dicts,
    session,
    run_named_query_sql,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def single_session(tmp_path):
    """Write a dataset with one synthetic recent session and no training data."""
    return write_tables(
        tmp_path,
        agent_sessions=[session("a")],
        tool_usages=[("a", "Bash", 2)],
        user_intents=[("a", 1, "語 語 語 語 語 語 語", None)],
    )


@pytest.fixture(params=["larger_data", "awkward_data", "single_session", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_topics(spark, data, larger_data):
    eligible_intents = run_named_query_sql(data, "eligible_intents").to_pylist()
    signatures = {
        (row["session_id"], row["turn_index"]): row["signature"]
        for row in eligible_intents
        if row["words"]
    }
    result = collect_sorted_tuples(learning.intent_topics(spark, data))
    assert Counter(row[:2] for row in result) == Counter(signatures.keys())

    members_by_topic = defaultdict(list)
    for row in result:
        members_by_topic[row[2:]].append(signatures[row[:2]])
    topic_by_signature = {}
    for (topic, size, words), members in members_by_topic.items():
        assert (
            0 <= topic < 20
            and size == len(members)
            and topic not in topic_by_signature.values()
        )
        assert 1 <= len(words.split()) <= 5 and set(words.split()) <= set(
            " ".join(members).split()
        )
        assert not topic_by_signature.keys() & members
        topic_by_signature |= dict.fromkeys(members, topic)
    if data == larger_data:
        assert (
            len(members_by_topic) >= 10
            and max(map(len, members_by_topic.values())) <= len(result) / 2
        )
        pairs = run_named_query_sql(data, "similar_intents").to_pylist()
        assert (
            np.mean(
                [
                    topic_by_signature[pair["signature_a"]]
                    == topic_by_signature[pair["signature_b"]]
                    for pair in pairs
                ]
            )
            >= 0.8
        )


def test_work_styles(spark, data, larger_data):
    skillless = set(
        run_named_query_sql(data, "recent_skillless_sessions")["session_id"].to_pylist()
    )
    tool_usages = pd.read_parquet(f"{data}/tool_usages.parquet").query(
        "session_id in @skillless"
    )
    tool_counts = tool_usages.pivot(
        index="session_id", columns="tool_name", values="use_count"
    ).fillna(0)
    total_calls = tool_counts.sum(axis=1)
    tool_shares = tool_counts[total_calls > 0].div(total_calls[total_calls > 0], axis=0)
    result = (
        learning.session_work_styles(spark, data)
        .toArrow()
        .to_pandas()
        .set_index("session_id")
        .sort_index()
    )

    assert list(result["tool_calls"].items()) == list(
        total_calls[total_calls > 0].items()
    )
    for style, sessions in result.groupby("style_id"):
        cluster_shares = tool_shares.loc[sessions.index]
        assert 0 <= style < 6 and set(sessions["style_tool"]) == {
            cluster_shares.mean().round(12).idxmax()
        }
        np.testing.assert_allclose(
            sessions["distance"],
            np.linalg.norm(cluster_shares - cluster_shares.mean(), axis=1),
            atol=1e-7,
        )
    if data == larger_data:
        assert len(tool_shares.drop_duplicates()) == len(
            tool_shares.join(result["style_id"]).drop_duplicates()
        )
        assert (result["distance"] ** 2).sum() <= 0.6 * (
            (tool_shares - tool_shares.mean()) ** 2
        ).to_numpy().sum()


def test_skill_suggestions(spark, data, larger_data):
    opening_intents = {
        row["session_id"]: row["intent_text"]
        for row in run_named_query_sql(data, "opening_intents").to_pylist()
    }
    label_by_session = {}
    for row in sorted(
        read_table_rows(data, "skill_usages"),
        key=lambda row: (-row["invocation_count"], row["skill_name"]),
    ):
        if row["skill_name"] != "skill-manager":
            label_by_session.setdefault(row["session_id"], row["skill_name"])
    dated_sessions = [
        row
        for row in read_table_rows(data, "agent_sessions")
        if row["started_at"] and row["session_id"] in opening_intents
    ]
    label_counts = Counter(
        label_by_session.get(row["session_id"])
        for row in dated_sessions
        if row["started_at"] <= CUTOFF
    )
    del label_counts[None]

    predictions_df, metrics = suggest_skills(activity(spark, data, AS_OF))
    result = collect_sorted_tuples(predictions_df)
    recent_ids = (
        row["session_id"] for row in dated_sessions if row["started_at"] > CUTOFF
    )
    assert Counter(row[:2] for row in result) == Counter(
        (id_, label_by_session.get(id_)) for id_ in recent_ids
    )
    for _, _, suggested_skill, confidence in result:
        assert (
            suggested_skill in label_counts and 0 <= confidence <= 1
            if label_counts
            else suggested_skill is confidence is None
        )
    assert len({(opening_intents[row[0]], *row[2:]) for row in result}) == len(
        {opening_intents[row[0]] for row in result}
    )
    if data == larger_data:
        labelled_rows = [row for row in result if row[1]]
        majority_label = min(
            label_counts, key=lambda label: (-label_counts[label], label)
        )
        assert metrics["accuracy"] == pytest.approx(
            np.mean([row[1] == row[2] for row in labelled_rows])
        )
        assert metrics["baseline_accuracy"] == pytest.approx(
            np.mean([row[1] == majority_label for row in labelled_rows])
        )
        assert metrics["accuracy"] >= 5 * metrics["baseline_accuracy"]


def test_recommendations(spark, data, larger_data):
    namespaced_skills = {
        row["full_name"]
        for row in run_named_query_sql(data, "skill_catalog").to_pylist()
        if row["namespace"]
    }
    sessions = {
        row["session_id"]: row
        for row in run_named_query_sql(data, "sessions_with_names").to_pylist()
    }
    train_skills = defaultdict(set)
    holdout_skills = defaultdict(set)
    for usage in read_table_rows(data, "skill_usages"):
        session_row = sessions.get(usage["session_id"])
        is_eligible = (
            session_row
            and session_row["started_at"]
            and session_row["project"] is not None
        )
        if is_eligible and usage["skill_name"] in namespaced_skills:
            (holdout_skills if session_row["started_at"] > CUTOFF else train_skills)[
                session_row["project_name"]
            ].add(usage["skill_name"])
    popularity = Counter(skill for skills in train_skills.values() for skill in skills)
    popular_skills = sorted(popularity, key=lambda skill: (-popularity[skill], skill))

    recommendations_by_project = defaultdict(list)
    for project, *row in sorted(
        collect_sorted_tuples(learning.recommend_project_skills(spark, data))
    ):
        recommendations_by_project[project].append(row)
    hits = baseline_hits = 0
    assert set(recommendations_by_project) <= set(train_skills)
    for project, used_skills in train_skills.items():
        unused_skills, rows = [
            skill for skill in popular_skills if skill not in used_skills
        ], recommendations_by_project[project]
        assert [row[0] for row in rows] == list(
            range(1, min(len(unused_skills), 5) + 1)
        )
        assert len({row[1] for row in rows} & set(unused_skills)) == len(rows)
        assert [row[2] for row in rows] == sorted(
            (row[2] for row in rows), reverse=True
        )
        assert all(
            used_later == (skill in holdout_skills[project])
            for _, skill, _, used_later in rows
        )
        hits += sum(row[3] for row in rows)
        baseline_hits += len(holdout_skills[project] & set(unused_skills[:5]))
    assert data != larger_data or hits > 2 * baseline_hits


def test_predict_turn_counts(spark, data, larger_data):
    predictions_df, metrics = predict_turn_counts(activity(spark, data, AS_OF))
    result = collect_dicts(predictions_df)
    recent_ids = run_named_query_sql(data, "recent_sessions")["session_id"].to_pylist()
    assert sorted(row["session_id"] for row in result) == sorted(recent_ids)
    for row in result:
        assert row["log_turns"] == pytest.approx(math.log1p(max(row["turn_count"], 0)))
        assert math.isfinite(row["predicted_log_turns"])
        assert row["excess"] == row["log_turns"] - row["predicted_log_turns"]
    if data == larger_data:
        sessions = pd.read_parquet(f"{data}/agent_sessions.parquet")
        train_mean = np.log1p(
            sessions["turn_count"][sessions["started_at"] <= CUTOFF]
        ).mean()
        assert metrics["squared_error"] == pytest.approx(
            np.mean([row["excess"] ** 2 for row in result])
        )
        assert metrics["squared_error"] <= 0.9 * np.mean(
            [(row["log_turns"] - train_mean) ** 2 for row in result]
        )


def test_training_excludes_recent_sessions(spark, tmp_path):
    # Two synthetic sessions with the same request but different outcomes.
    data = write_tables(
        tmp_path,
        agent_sessions=[
            session("old", started_at=CUTOFF, turns=1),
            session("new", turns=99),
        ],
        skill_usages=[("old", "earlier", 1), ("new", "later", 1)],
        user_intents=[("old", 1, "do it", None), ("new", 1, "do it", None)],
    )
    session_activity = activity(spark, data, AS_OF)
    assert collect_sorted_tuples(
        suggest_skills(session_activity).predictions, "suggested_skill"
    ) == [("earlier",)]
    assert collect_sorted_tuples(
        predict_turn_counts(session_activity).predictions, "predicted_log_turns"
    ) == [(math.log(2),)]
    untrained = predict_turn_counts(activity(spark, data, AS_OF - timedelta(days=1)))
    assert collect_sorted_tuples(untrained.predictions, "predicted_log_turns") == [
        (0.0,),
        (0.0,),
    ]


def test_topics_split_long_similarity_chains_and_use_rare_terms(spark, tmp_path):
    rng = np.random.default_rng(1)
    chain_texts = [" ".join(f"link{n + k}x" for k in range(10)) for n in range(700)]
    theme_texts = [
        " ".join(f"theme{n % 5}word{w}" for w in rng.choice(150, 8)) for n in range(500)
    ]
    data = write_tables(
        tmp_path,
        agent_sessions=[session(str(n)) for n in range(1200)],
        user_intents=[
            (str(n), 1, text, None) for n, text in enumerate(chain_texts + theme_texts)
        ],
    )
    result = collect_sorted_tuples(
        learning.intent_topics(spark, data), "session_id", "topic_id", "topic_size"
    )
    assert max(size for _, _, size in result) <= 600
    theme_counts_by_topic = defaultdict(Counter)
    for id_, topic, _ in result:
        theme_counts_by_topic[topic][int(id_) % 5 if int(id_) >= 700 else "chain"] += 1
    assert (
        sum(max(counts.values()) for counts in theme_counts_by_topic.values())
        >= 0.9 * 1200
    )


def test_work_styles_distinguish_rarely_used_tools(spark, tmp_path):
    tool_usages = [(f"c{n}", f"common{k}", 1) for n in range(40) for k in range(70)]
    tool_usages += [
        (f"{prefix}{n}", f"{prefix}{k}", 1)
        for prefix in "xy"
        for n in range(3)
        for k in range(40)
    ]
    sessions = [session(id_) for id_ in sorted({usage[0] for usage in tool_usages})]
    data = write_tables(tmp_path, agent_sessions=sessions, tool_usages=tool_usages)
    result = collect_sorted_tuples(
        learning.session_work_styles(spark, data), "session_id", "style_id"
    )
    assert (
        len({style for _, style in result})
        == len({(id_[0], style) for id_, style in result})
        == 3
    )


def test_term_contributes_to_score_of_every_cooccurring_skill(spark, tmp_path):
    ids = [f"s{n:02d}" for n in range(12)]
    data = write_tables(
        tmp_path,
        agent_sessions=[
            session("new"),
            *(session(id_, started_at=CUTOFF) for id_ in ids),
        ],
        skill_usages=[(id_, id_, 1) for id_ in ids],
        user_intents=[(id_, 1, "deploy", None) for id_ in ["new", *ids]],
    )
    assert collect_sorted_tuples(learning.suggest_skill_for_session(spark, data)) == [
        ("new", None, "s00", 1 / 12)
    ]
