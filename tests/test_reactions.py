"""Tests for learning follow-up cues from a request's position in its session, on synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
import regex

from skillsift.analysis.activity import SessionActivity, AnalysisWindow
from skillsift.learning.reactions import FollowUpCueModel, learn_cues
from skillsift.queries.learning import follow_up_cues, skill_reactions
from tests.support import (
    AS_OF,
    create_df,
    collect_dicts,
    session,
    collect_sorted_tuples,
    write_tables,
)

REQUESTS_SCHEMA = "session_id string, intent_text string, follow_up bigint"


def get_prefixes(text):
    token_pattern = r" ?(?:(?:(?![\p{Han}\p{Hiragana}\p{Katakana}])[\p{L}\p{N}])+|[^ ])"
    return list(
        accumulate(
            regex.findall(token_pattern, " ".join((text or "").lower().split()))[:12]
        )
    )


def reference_cues(rows):
    counts = [Counter(), Counter()]
    sessions_by_prefix = defaultdict(set)
    for session_id, text, follow_up in rows:
        counts[follow_up].update(get_prefixes(text))
        for prefix in get_prefixes(text) * follow_up:
            sessions_by_prefix[prefix].add(session_id)
    opening_counts, follow_up_counts = counts
    totals = Counter(follow_up for *_, follow_up in rows)
    candidates = {
        prefix
        for prefix, count in follow_up_counts.items()
        if count * totals[0] >= 8 * (opening_counts[prefix] + 1) * totals[1]
        and len(sessions_by_prefix[prefix]) >= 5
    }
    for stem in (
        prefix
        for prefix in candidates
        if candidates.isdisjoint(get_prefixes(prefix)[:-1])
    ):
        extensions = (prefix for prefix in candidates if stem in get_prefixes(prefix))
        frequent_extensions = [
            prefix
            for prefix in extensions
            if follow_up_counts[prefix] >= 0.9 * follow_up_counts[stem]
        ]
        yield stem, max(frequent_extensions, key=len), follow_up_counts[
            stem
        ], opening_counts[stem]


def test_cues_match_reference_implementation(spark):
    rng = random.Random(1)
    prefixes = [
        "Not like that: ",
        "not  like\nthat: ",
        "no, ",
        "no ",
        "違う、",
        "try that again ",
        "",
    ]

    def make_request():
        return f"{rng.choice(['try to fix', 'note', 'add', '直して'])} item{rng.randrange(999)}"

    rows = [(f"s{n}", make_request(), 0) for n in range(300)]
    rows += [
        (f"s{n % 300}", rng.choice(prefixes) + make_request(), 1) for n in range(900)
    ]
    rows += [("s0", "tick tock", 1)] * 400 + [
        ("s1", None, 1),
        ("s2", " ", 1),
        ("x", "no way", 0),
    ]
    requests_df = create_df(spark, REQUESTS_SCHEMA, rows).selectExpr(
        "*", "follow_up = 1 AS is_follow_up"
    )
    actual = collect_sorted_tuples(learn_cues(requests_df))
    assert set(actual) == set(reference_cues(rows))
    assert {stem: cue for stem, cue, *_ in actual} == {
        "not": "not like that:",
        "no": "no",
        "違": "違う、",
        "try that": "try that again",
    }


def test_detects_overrepresented_cues_per_skill(spark, tmp_path):
    follow_ups = {f"old{n}": ["wait, redo it", "thanks"][n % 2] for n in range(40)}
    follow_ups |= {f"bad{n}": "Wait, redo that" for n in range(10)}
    follow_ups |= {f"good{n}": ["thanks", "oops"][n % 2] for n in range(30)}
    data_dir = write_tables(
        tmp_path,
        agent_sessions=[
            session(id_, started_at=AS_OF - timedelta(days=60 * id_.startswith("old")))
            for id_ in follow_ups
        ],
        skill_usages=[
            (id_, id_.rstrip("0123456789"), 1) for id_ in [*follow_ups, "bad0"]
        ],
        user_intents=[
            *((id_, 1, None, None) for id_ in follow_ups),
            *(
                (id_, 2, "thanks to CI" if id_ == "good0" else "fix it", None)
                for id_ in follow_ups
            ),
            *((id_, 5, text, None) for id_, text in follow_ups.items()),
            *(("orphan", turn, "thanks", None) for turn in (1, 2)),
        ],
    )
    model = FollowUpCueModel(
        SessionActivity.open(spark, data_dir, AnalysisWindow(AS_OF))
    )
    cues_df, metrics = model.held_out_counts()
    assert collect_sorted_tuples(
        cues_df, "cue", "recent_follow_ups", "recent_openings", "corrections"
    ) == [
        ("thanks", 15, 1, 0),
        ("wait, redo it", 10, 0, 10),
    ]
    assert metrics == {
        "precision": 25 / 26,
        "recall": 25 / 40,
        "baseline_precision": 0.5,
    }
    assert collect_sorted_tuples(model.by_skill()) == [
        (
            "bad",
            "wait, redo it",
            10,
            10,
            2.5,
            pytest.approx(7.5 / math.sqrt(2.5 * 0.75)),
        ),
        (
            "good",
            "thanks",
            30,
            15,
            11.25,
            pytest.approx(3.75 / math.sqrt(11.25 * 0.625)),
        ),
    ]


def test_cues_generalize_to_held_out_sessions(spark, larger_data):
    cues_df, metrics = FollowUpCueModel(
        SessionActivity.open(spark, larger_data, AnalysisWindow(AS_OF))
    ).held_out_counts()
    assert metrics["precision"] > 0.99 and metrics["baseline_precision"] < 0.8
    assert metrics["recall"] > 0.8
    assert {"not like that:", "one more thing,", "ありがとう"} <= {
        r["cue"] for r in collect_dicts(cues_df)
    }


@pytest.mark.parametrize("query", [follow_up_cues, skill_reactions])
def test_empty_tables_have_no_cues(spark, empty_data, query):
    assert query(spark, empty_data).count() == 0
