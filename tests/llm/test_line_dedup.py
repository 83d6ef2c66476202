import random

import pytest

from skillsift.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distance,
    assign_random_ids,
    random_text,
    split_words,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "kept_text", "n_exact", "n_near")


def is_within_edit_distance(left, right, max_distance):
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    if not max_distance or not (left and right):
        return len(left) + len(right) <= max_distance
    prefix_pairs = ((left[:-1], right), (left, right[:-1]), (left[:-1], right[:-1]))
    return any(
        is_within_edit_distance(*pair, max_distance - 1) for pair in prefix_pairs
    )


def brute_force_deduplicate_lines(rows, max_distance):
    seen, results = set(), []
    for id_, text in sorted(rows):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            if line in seen:
                n_exact += 1
            elif split_words(line) and any(
                is_within_edit_distance(line, other, max_distance) for other in seen
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            if split_words(line):
                seen.add(line)
        results.append((id_, text and "\n".join(kept_lines), n_exact, n_near))
    return sorted(results, key=repr)


def add_typos(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "\U0001f600"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("bound", "lengths"),
    [(0, [3, 40]), (1, [1, 2, 9, 31, 32, 47, 48, 64, 65, 130, 1200]), (2, [4, 20])],
)
def test_deduplicated_lines_match_brute_force(spark, bound, lengths):
    rng = random.Random(6)
    base_lines = [
        random_text(rng, n, alphabet)[:n]
        for n in lengths
        for alphabet in ("a", "abcdefgö")
    ]
    base_lines += ["a" * n for n in lengths]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.randint(0, 3)) for _ in range(8)
        )
        for _ in range(50)
    ]
    rows = assign_random_ids([*texts, *EDGE_CASE_TEXTS * 2])
    deduplicated_df = remove_repeated_lines(make_documents_df(spark, rows), bound)
    assert collect_sorted_tuples(
        deduplicated_df, *RESULT_COLUMNS
    ) == brute_force_deduplicate_lines(rows, bound)


def test_detects_single_edit_at_every_position(spark):
    rng = random.Random(7)
    rows = []
    for pos in range(160):
        for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1)):
            line = random_text(rng, 160)[: rng.choice([159, 160, 161])]
            edited = line[:pos] + inserted + line[pos + n_deleted :]
            rows.append(
                (
                    len(rows),
                    f"{line}\n{edited}",
                    edit_distance(line[pos:], edited[pos:]),
                )
            )
    deduplicated_df = remove_repeated_lines(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    assert dict(collect_sorted_tuples(deduplicated_df, "doc_id", "n_near")) == {
        id_: n_near for id_, _, n_near in rows
    }


def test_handles_long_lines_and_null_or_duplicate_ids(spark):
    long_line = random_text(random.Random(8), 150_000)
    one_edit, two_edits = (
        f"{long_line[:700_001]}#{long_line[700_001:]}",
        f"#{long_line}#",
    )
    rows = [
        (1, long_line),
        (2, one_edit),
        (3, two_edits),
        (4, "abc\nabc"),
        (4, "abc\nabc"),
    ]
    rows += [(None, "abc"), (5, "bac\n\nabd")]
    actual = collect_sorted_tuples(
        remove_repeated_lines(make_documents_df(spark, rows)),
        *RESULT_COLUMNS,
        "n_lines",
    )
    assert actual == [
        (1, long_line, 0, 0, 1),
        (2, "", 0, 1, 1),
        (3, two_edits, 0, 0, 1),
        (4, "abc", 1, 0, 2),
        (4, "abc", 1, 0, 2),
        (5, "bac\n", 0, 1, 3),
        (None, "abc", 0, 0, 1),
    ]
