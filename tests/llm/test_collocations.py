import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from skillsift.llm import phrase_counts, queries, sql
from skillsift.llm.collocations import select_top_collocations, score_collocations
from skillsift.llm.phrase_counts import frequent_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, run_duckdb_query
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def make_corpus_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


def reference_counts(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(counts, top_k):
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        scored = []
        for phrase, freq in freqs.items():
            words = phrase.split(" ")
            containing_freqs = (
                freqs[other]
                for other in freqs
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if len(words) > 1 and all(
                100 * other_freq < 50 * freq for other_freq in containing_freqs
            ):
                splits = ((words[:k], words[k:]) for k in range(1, len(words)))
                split_freqs = [
                    (freqs[" ".join(prefix)], freqs[" ".join(suffix)])
                    for prefix, suffix in splits
                ]
                left, right = min(
                    split_freqs,
                    key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        freqs[""],
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@pytest.mark.parametrize(
    ("min_count", "max_words", "options"),
    [(10, 3, {}), (4, 4, {"shards": 2, "filter_bytes": 8}), (900, 2, {"shards": 1})],
)
def test_counts_and_collocations_match_brute_force(
    spark, min_count, max_words, options
):
    rng = random.Random(23)
    tokens = [
        *"aaaABbcÉé",
        "\U0001f600",
        "￮",
        "new york",
        "x\x00\xa0y",
        *".,;:!?\t\r\x0b",
    ]
    texts = [" ".join(rng.choices(tokens, k=size)) for size in [120] * 40 + [8_000]]
    rows = [
        (rng.choice(["en", "und", None, ""]), text)
        for text in texts + EDGE_CASE_TEXTS * 12
    ]
    rows += [("ha", "ha " * 200_000), ("rare", "too few words"), rows[0]]
    docs_df = make_corpus_df(spark, rows).withColumns(
        dict.fromkeys(["shard", "size", "count"], lit("mine"))
    )

    phrases_df = frequent_phrases(
        docs_df.repartition(4), min_count, max_words, **options
    )
    expected = reference_counts(rows, min_count, max_words)
    assert {
        (lang, phrase): count
        for lang, phrase, count in collect_sorted_tuples(phrases_df)
    } == expected
    top_df = select_top_collocations(score_collocations(phrases_df), 25)
    assert collect_sorted_tuples(top_df) == sorted(
        reference_collocations(expected, 25), key=repr
    )


def test_shard_pruning_keeps_dispersed_phrase_and_drops_most_candidates(
    spark, monkeypatch
):
    rng = random.Random(24)
    candidate_counts = []
    original_union = phrase_counts._union

    def count_and_union(shard_dfs, plan):
        candidate_counts.extend(shard_df.count() for shard_df in shard_dfs)
        return original_union(shard_dfs, plan)

    monkeypatch.setattr(phrase_counts, "_union", count_and_union)
    injected_phrases = ["Just Enough"] * 10 + ["One Short"] * 9
    rows = [("en", f"{random_text(rng, 200)}. {phrase}") for phrase in injected_phrases]
    phrases_df = frequent_phrases(make_corpus_df(spark, rows)).where(
        col("phrase").contains(" ")
    )
    assert collect_sorted_tuples(phrases_df) == [("en", "just enough", 10)]
    assert len(candidate_counts) == 3 and sum(candidate_counts) < 200


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**15
    counts = {
        "": 9 * large_count,
        "x": large_count,
        "y": large_count,
        "x y": large_count - 1,
    }
    counts |= {"a": 10**9, "b": 10**9, "c": 10**10, "a b": 21, "b c": 20, "a b c": 10}
    rows = [("en", *item) for item in counts.items()]
    scored_df = score_collocations(
        create_df(spark, "lang string, phrase string, count bigint", rows)
    )
    assert collect_sorted_tuples(scored_df, "phrase", "l", "r", "score") == [
        ("a b c", 10**9, 20, 0),
        ("a b", 10**9, 10**9, 0),
        ("x y", large_count, large_count, 999_999),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert not collect_dicts(
        select_top_collocations(
            score_collocations(frequent_phrases(make_corpus_df(spark, rows)))
        )
    )


def test_query_matches_reference_sql(spark, sample_data):
    actual = collect_dicts(queries.top_collocations(spark, sample_data))
    assert_same_rows(actual, run_duckdb_query(sample_data, sql.TOP_COLLOCATIONS))
    assert actual
