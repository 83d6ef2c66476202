"""Quality rules, evaluated as a short-circuit cascade ordered by rejection rate per unit of cost.

All rules are native Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skillsift.llm.columns import (
    WORD_PATTERN,
    let,
    match_count,
    null_to_empty,
    with_struct_fields,
    words,
)

SAMPLE_ROWS = 500


class Rule(NamedTuple):
    """A named predicate that rejects a row when true. A null result counts as a pass."""

    name: str
    rejects: Column


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean evaluation time per row, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


class QualityMetrics(NamedTuple):
    """Per-document counts used by the standard rules."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column | str, word_array: Column | None = None) -> QualityMetrics:
        """Build lazily evaluated metric expressions, so a cascade skips those it doesn't reach."""
        word_array = words(text) if word_array is None else word_array
        counts = (
            array_size(word_array),
            F.length(concat_ws("", word_array)),
            match_count(text, "[#*$%&|<>]"),
            _count_duplicate_lines(text),
            let(_window_hashes(word_array), _count_words_in_repeated_windows),
        )
        return cls(*(count.cast("bigint") for count in counts))

    @classmethod
    def stored(cls) -> QualityMetrics:
        """Reference the precomputed columns added by `with_quality_metrics`."""
        return cls(*map(col, cls._fields))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over each full text. All are 0 for a null or empty text.

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by 8-word windows that occur more than once.
    """

    def build_metrics_struct(word_array: Column) -> Column:
        counts = QualityMetrics.of("text", word_array)._asdict()
        return struct(*(count.alias(name) for name, count in counts.items()))

    return with_struct_fields(docs, let(words("text"), build_metrics_struct))


def base_rules(metrics: QualityMetrics) -> list[Rule]:
    """Return rules that reject documents with under 20 words or over 30% repeated passages."""
    return [
        Rule("too_short", metrics.n_words < 20),
        Rule("repeated_passages", 100 * metrics.n_repeat_words > 30 * metrics.n_words),
    ]


def standard_rules(
    text: Column | str = "text", metrics: QualityMetrics | None = None
) -> list[Rule]:
    """Return the base rules plus checks for symbol spam, tables, excess capitals and repetition."""
    metrics = metrics or QualityMetrics.of(text)
    n_dup_lines = metrics.n_dup_lines
    n_lines = match_count(text, r"\S[^\n]*+")
    # Matching a leading space finds the start of a word faster than a regex lookbehind.
    padded_text = concat(lit(" "), text)
    n_non_alpha_words = match_count(padded_text, r"\s[^\s\p{L}]++(?!\S)")
    n_doubled_words = match_count(padded_text, r"\s(\S++)(?=\s++\1(?!\S))")
    return [
        *base_rules(metrics),
        Rule("symbols", 100 * metrics.n_symbols > 20 * metrics.n_words),
        Rule("repeated_lines", (n_dup_lines > 0) & (100 * n_dup_lines > 50 * n_lines)),
        Rule("overlong_words", metrics.word_chars > 20 * metrics.n_words),
        Rule("capitals", 100 * match_count(text, r"\p{Lu}") > 40 * metrics.word_chars),
        Rule("few_letters", 100 * n_non_alpha_words > 40 * metrics.n_words),
        Rule("doubled_words", 100 * n_doubled_words > 30 * metrics.n_words),
    ]


def apply_cascade(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Apply the rules and add `kept` and `rejected_by` (the first rule to reject the row, or null).

    Rules are evaluated until one rejects the row, so the sample affects only their order. The order
    depends on timings: `kept` is deterministic, but `rejected_by` may vary between runs for a row
    that fails several rules. Duplicate rows get the same result, empty input gives empty output,
    and the standard rules reject null and empty texts as too short.

    `row_count` only sets the sampling rate and defaults to `df.count()`. Pass it when `df` comes
    from `with_quality_metrics`, which Spark can't count without computing every metric. Texts are
    never truncated. Other columns are preserved unless their names collide with an output column.
    """
    ordered_rules = order_rules_by_efficiency(
        estimate_rules(df, rules, key, sample_rows, row_count)
    )
    rejections = (when(rule.rejects, rule.name) for rule in ordered_rules)

    def build_result(rule_name: Column) -> Column:
        return struct(rule_name.isNull().alias("kept"), rule_name.alias("rejected_by"))

    return with_struct_fields(
        df, let(coalesce(*rejections, lit(None).cast("string")), build_result)
    )


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejections per unit time, breaking ties by cost then input order."""
    ranked = sorted(
        estimates, key=lambda e: (-e.rejection_rate / e.nanoseconds, e.nanoseconds)
    )
    return [estimate.rule for estimate in ranked]


def estimate_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS,
    row_count: int | None = None,
) -> list[RuleEstimate]:
    """Profile all rules in one job on at most `sample_rows` rows, sampled by the hash of `key`."""
    if not rules:
        return []
    n_buckets = max((df.count() if row_count is None else row_count) // sample_rows, 1)
    sample = df.where(pmod(xxhash64(key), lit(n_buckets)) == 0)

    def profile_rule(rule: Rule) -> Column:
        def evaluate(start_time: Column) -> Column:
            rejected = when(rule.rejects, 1).otherwise(0).alias("rejected")
            return struct(rejected, (_nano_time() - start_time).alias("nanoseconds"))

        return let(_nano_time(), evaluate)

    trials = sample.select(array(*map(profile_rule, rules)).alias("trials")).limit(
        sample_rows
    )
    means = (
        struct(*(avg(col("trials")[i][field]) for field in ("rejected", "nanoseconds")))
        for i in range(len(rules))
    )
    return [
        RuleEstimate(rule, rate or 0.0, max(nanoseconds or 0.0, 1.0))
        for rule, (rate, nanoseconds) in zip(
            rules, trials.agg(*means).first(), strict=True
        )
    ]


def _nano_time() -> Column:
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")


def _count_duplicate_lines(text: Column | str) -> Column:
    lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(lines, lambda arr: array_size(arr) - array_size(array_distinct(arr)))


def _window_hashes(word_array: Column) -> Column:
    """Hash every 8-word sliding window by combining 2-word and then 4-word window hashes."""

    def double_window(hashes: Column, length: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            count = greatest(array_size(halves) - length, lit(0))
            left = F.slice(halves, 1, count)
            right = F.slice(halves, 1 + length, count)
            return zip_with(left, right, lambda a, b: xxhash64(a, b))

        return let(hashes, hash_pairs)

    return double_window(double_window(double_window(word_array, 1), 2), 4)


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    def find_repeated_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(windows, i + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        counts = transform(starts, lambda s, i: least(get(starts, i + 1) - s, lit(8)))
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    windows = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    all_distinct = array_size(array_distinct(hashes)) == array_size(hashes)
    starts = let(sort_array(windows), find_repeated_starts)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))
