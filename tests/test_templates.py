"""Tests for request template mining and task labeling. Requests defined here are synthetic."""

from collections import Counter, defaultdict
from random import Random

import regex

from skillsift.learning.templates import (
    SLOT_PLACEHOLDER,
    mine_templates,
    assign_request_templates,
)
from skillsift.queries import learning, proposals
from skillsift.sources.tables import read_table
from tests.support import (
    AS_OF,
    create_df,
    collect_dicts,
    session,
    read_table_rows,
    collect_sorted_tuples,
    word_set,
    write_tables,
)


def name(rng):
    return "".join(rng.choices("bdgkvz", k=9))


def reconstruct_text(template, slots):
    """Fill in the template and return the text and the character offsets covered by slots."""
    text, *literals = template.split(SLOT_PLACEHOLDER)
    slot_offsets = set()
    for slot, literal in zip(slots, literals, strict=True):
        slot_offsets.update(range(len(text), len(text) + len(slot)))
        text += slot + literal
    return text, slot_offsets


def test_detects_identifiers_by_pattern_frequency_and_position(spark):
    rng = Random(5)
    texts = [f"Please charge the late payout for {name(rng)} today" for _ in range(6)]
    texts += [f"{name(rng)}の設定が古いので修正して" for _ in range(2)]
    texts += ["Please charge the late payout for acme today"] * 40
    edge_cases = [
        "",
        " \n",
        "a <*> b <*<*>>",
        "\U0001f680!",
        "charge payout: src/a_b.py, ABC-12, run()",
    ]
    rows = [
        (f"s{n}", 1, text, None) for n, text in enumerate([*texts, *edge_cases, None])
    ]
    templates_df = mine_templates(create_df(spark, "user_intents", rows))
    actual = {text: fields for text, *fields in collect_sorted_tuples(templates_df)}

    assert {text: reconstruct_text(*actual[text][:2])[0] for text in actual} == {
        t: t for t in texts + edge_cases
    }
    assert {(actual[text][0], actual[text][2]) for text in texts} == {
        ("Please charge the late payout for <*> today", "charge-payout"),
        ("<*>の設定が古いので修正して", "修正-設定"),
    }
    assert actual[edge_cases[-1]][1:] == [
        ["src/a_b.py", "ABC-12", "run()"],
        "charge-payout",
    ]
    assert all(actual[text][2] is None for text in edge_cases[:-1])


def test_slots_mask_rare_words_and_task_labels_match_skills(spark, larger_data):
    tables = (
        read_table(spark, larger_data, table)
        for table in ("user_intents", "skill_usages")
    )
    templates_df, metrics = assign_request_templates(*tables)
    assert metrics["openings"] >= 500 and metrics["task_agreement"] >= 0.9

    input_rows = read_table_rows(larger_data, "user_intents")
    texts = {
        (row["session_id"], row["turn_index"]): row["intent_text"] for row in input_rows
    }
    word_sessions = defaultdict(set)
    template_sessions = defaultdict(set)
    word_counts = Counter()
    masked_counts = Counter()
    for row in (rows := collect_dicts(templates_df)):
        text, slot_offsets = reconstruct_text(row["template"], row["slots"])
        assert text == texts.pop((row["session_id"], row["turn_index"])) and all(
            row["slots"]
        )
        template_sessions[row["template"]].add(row["session_id"])
        for word in regex.finditer(r"[\p{L}\p{N}]+", text.lower()):
            word_sessions[word[0]].add(row["session_id"])
            word_counts[word[0]] += 1
            masked_counts[word[0]] += not slot_offsets.isdisjoint(range(*word.span()))
    assert set(texts.values()) == {None}
    assert all(
        row["template_sessions"] == len(template_sessions[row["template"]])
        for row in rows
    )

    session_count = len({row["session_id"] for row in rows})
    rare_words = [
        word
        for word in word_sessions
        if len(word_sessions[word]) <= 0.001 * session_count
    ]
    common_words = [
        word
        for word in word_sessions
        if len(word_sessions[word]) > 0.01 * session_count
    ]
    assert sum(map(masked_counts.get, rare_words)) >= 0.9 * sum(
        map(word_counts.get, rare_words)
    )
    assert sum(map(masked_counts.get, common_words)) <= 0.25 * sum(
        map(word_counts.get, common_words)
    )


def test_requests_differing_only_in_identifiers_produce_one_finding(spark, tmp_path):
    rng = Random(6)
    ids = [f"s{n:02d}" for n in range(20)]
    texts = [
        f"charge the payout for {name(rng)}, {name(rng)} and {name(rng)}"
        for _ in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        agent_sessions=[
            session(id_, turns=400 if id_ in ids[:4] else 9) for id_ in ids
        ],
        skill_usages=[(id_, "billing" if id_ in ids[:4] else "tidy", 1) for id_ in ids],
        user_intents=[(id_, 1, text, None) for id_, text in zip(ids, texts)],
        skill_files=[("global/billing.md", "1. Check the payout.", AS_OF)],
    )
    (finding,) = collect_dicts(proposals.review_skill_instructions(spark, data_dir))
    assert finding["advice"] == (
        "Add a step for charge-payout, asked for in 4 of 4 sessions. "
        "The text never mentions: charge."
    )
    assert word_set(finding["evidence"]) == frozenset.intersection(
        *map(word_set, texts)
    )


def test_empty_input_produces_no_templates(spark, empty_data):
    assert learning.mine_request_templates(spark, empty_data).isEmpty()
