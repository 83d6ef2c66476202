"""Vote aggregation for skill suggestions, tested on synthetic requests."""

import math
from collections import Counter
from random import Random

from skillsift.learning.suggestions import PRIOR_SESSIONS, suggest_skills
from skillsift.queries.inputs import activity
from tests.support import (
    AS_OF,
    CUTOFF,
    get_shuffled_columns,
    session,
    collect_sorted_tuples,
    write_tables,
)


def test_counts_all_votes_without_shuffling_session_skill_pairs(
    spark, tmp_path, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(5)
    vocabulary = [f"w{n}" for n in range(150)]
    session_tokens = {
        f"s{n}": ["please", *rng.sample(vocabulary, 4)] for n in range(260)
    }
    labels = {id_: f"skill{rng.randrange(30)}" for id_ in list(session_tokens)[:200]}
    session_tokens |= {"unknown": ["unheard"], "wordless": []}
    data_dir = write_tables(
        tmp_path,
        agent_sessions=[
            session(id_, started_at=CUTOFF if id_ in labels else AS_OF)
            for id_ in session_tokens
        ],
        skill_usages=[(id_, skill, 1) for id_, skill in labels.items()],
        user_intents=[
            (id_, 1, " ".join(tokens), None) for id_, tokens in session_tokens.items()
        ],
    )

    def compute_expected_prediction(id_):
        votes = Counter()
        for token in session_tokens[id_]:
            skill_counts = Counter(
                skill
                for train_id, skill in labels.items()
                if token in session_tokens[train_id]
            )
            for skill, count in skill_counts.items():
                share = count / (skill_counts.total() + PRIOR_SESSIONS)
                votes[skill] += math.ceil(share * share * 1_000_000)
        scores = votes or Counter(labels.values())
        top_skill = max(sorted(scores), key=scores.get)
        return id_, None, top_skill, votes[top_skill] / max(votes.total(), 1)

    actual = collect_sorted_tuples(
        suggest_skills(activity(spark, data_dir, AS_OF)).predictions
    )
    assert actual == sorted(
        map(compute_expected_prediction, session_tokens.keys() - labels.keys()),
        key=repr,
    )
    shuffles = get_shuffled_columns(written_plans)
    assert shuffles and not any(
        {"session_id", "skill"} <= columns for columns in shuffles
    )
