"""Mix data sources using weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced points from the start of training (position 0)
to the end (1), with linear interpolation. Its integral is the source's overall mixture weight,
which determines its target word count. Each source's documents are read in a seeded order that
repeats every epoch. A document is scheduled at the position where the source's cumulative word
demand reaches the document's offset in that order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skillsift.llm.columns import WORD_PATTERN, attach, let, match_count
from skillsift.llm.steps import group_count, settled
from skillsift.operators.ranking import running_totals
from skillsift.operators.staging import stage, stage_with_metrics

_FILES_PER_STRETCH = 1024
_WORDS_PER_RANGE = 1 << 24


def sample_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `positions` to rows (doc_id, text, source).

    `schedules` has one row (source, weights) per source. The budget, `budget_share` of all words,
    is split across sources by weight. Each target is capped at `max_epochs` times the source's
    size, and the excess is redistributed. Documents are sampled whole, once per entry in
    `positions`, so a source's total `taken` words are within half a document of its target.

    A null source is treated as its own source. Sources without a schedule are not sampled, null and
    negative weights count as 0, and if a source has several schedules the maximum is used. Null or
    empty texts have size 0 and are never sampled. Duplicate rows all count and are sampled
    together. The result depends on `seed` but not on partitioning, and empty input gives empty
    output. Texts are never truncated. Other columns are preserved unless they share a name with an
    output column.
    """

    def build_result(plan_row: Column) -> Column:
        return struct(
            *(plan_row[name].alias(name) for name in ("size", "source_size", "target")),
            (plan_row["size"] * array_size(plan_row["at"])).alias("taken"),
            plan_row["at"].alias("positions"),
        )

    plan = _build_sampling_plan(docs, schedules, budget_share, max_epochs, seed)
    return attach(docs, plan, build_result, _queue_key(seed))


def expand_in_training_order(sampled: DataFrame) -> DataFrame:
    """Explode `positions` into one row per sample, range-sorted by `position` and then `doc_id`."""
    rows = sampled.withColumn("position", explode("positions")).drop("positions")
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions(
        "position", "doc_id"
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows selected by `sample_documents`, once per sample, in training order.

    The samples are range-partitioned first, without their text. Positions increase along a source's
    seeded order, so each partition holds one interval of that order per epoch, and a range join on
    those intervals assigns texts to partitions. Each text is then shuffled once, directly to its
    target partition. A second shuffle is needed only if there are too many intervals to broadcast.

    Ties are broken by the seeded order. Nulls, empty and long texts, duplicate rows and empty input
    are handled as in `sample_documents`. Other columns are preserved regardless of name.
    """
    key = _queue_key(seed)
    plan = _build_sampling_plan(docs, schedules, budget_share, max_epochs, seed)
    samples = plan.select(*key, "size", posexplode("at").alias("epoch", "position"))
    num_partitions = group_count(
        docs, samples.agg(F.sum("size")).first()[0], _WORDS_PER_RANGE
    )
    sort_cols = ["position", "lot", "text_hash", "stream"]
    samples = samples.drop("size").repartitionByRange(num_partitions, *sort_cols)
    samples = stage(samples.withColumn("range", spark_partition_id()))

    keyed_docs = docs.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in key.items())
    )
    # Within a partition, each document row sorts right after the sample row holding its position.
    sample_window = (
        Window.partitionBy("range", "lot", "text_hash", "stream", "epoch")
        .orderBy(asc_nulls_last("position"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _assign_range_partitions(keyed_docs, samples, num_partitions)
        .unionByName(samples, allowMissingColumns=True)
        .repartitionById(num_partitions, "range")
        .withColumn("position", first("position").over(sample_window))
        .dropna(subset=["row", "position"])
        .sortWithinPartitions(*sort_cols)
        .select("row.*")
    )


def with_sequence_no(df: DataFrame) -> DataFrame:
    """Add `sequence_no`, each row's zero-based index in the order the table was written.

    Spark reads files by size rather than in write order, so this restores the training order of a
    saved mix. It uses per-file row counts and does not sort the rows. `df` should be an unmodified
    Parquet read; a DataFrame that is not file-backed is staged first, in its current order.
    Duplicate rows get distinct numbers, and empty input gives empty output.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        df = stage(df)
        metadata = df.metadataColumn("_metadata")
    task = zeroifnull(
        regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    )
    files = stage(
        df.groupBy(metadata["file_path"].alias("file")).count().withColumn("task", task)
    )
    bucket = floor(col("task") / _FILES_PER_STRETCH)
    files = stage(running_totals(files, [], bucket, ["task", "file"], end=col("count")))

    def add_file_offset(file: Column) -> Column:
        return struct(
            (file["end"] - file["count"] + col("sequence_no")).alias("sequence_no")
        )

    indexed = df.withColumn("sequence_no", metadata["row_index"])
    return attach(indexed, files, add_file_offset, {"file": metadata["file_path"]})


@settled
def _build_sampling_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return one narrow row per distinct document, with its scheduled positions in `at`."""
    key = _queue_key(seed)
    doc_sizes = stage(
        docs.select(
            *(c.alias(n) for n, c in key.items()),
            match_count("text", WORD_PATTERN).alias("size"),
        )
        .groupBy(*key, "size")
        .agg(F.sum("size").alias("words"))
    )
    plan = doc_sizes.join(
        _compute_source_targets(doc_sizes, schedules, budget_share, max_epochs),
        "stream",
    )
    # For a source with n documents, the running total uses about sqrt(n) buckets of sqrt(n) rows.
    bucket = floor(col("lot") / 2.0**64 * sqrt("documents"))
    plan = running_totals(
        plan, ["stream"], bucket, ["lot", "text_hash"], end=col("words")
    )

    midpoint = col("end") - col("words") / 2
    offsets = array(
        *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
    )
    selected = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected, lambda offset: _schedule_position(offset / col("target"))
    )
    return plan.select(*key, "size", "source_size", "target", positions.alias("at"))


def _assign_range_partitions(
    keyed_docs: DataFrame, samples: DataFrame, num_partitions: int
) -> DataFrame:
    """Emit each row once per (`epoch`, `range`) whose interval for its source contains its `lot`.

    The `lot` hashes are binned into roughly one bin per partition, so the range join compares each
    row with only a few intervals.
    """

    def hash_bin(hash_col: str) -> Column:
        return shiftright(hash_col, 64 - num_partitions.bit_length())

    intervals = stage(
        samples.groupBy("stream", "epoch", "range")
        .agg(F.min("lot").alias("first"), F.max("lot").alias("last"))
        .withColumn("cell", explode(sequence(hash_bin("first"), hash_bin("last"))))
    )
    return (
        keyed_docs.withColumn("cell", hash_bin("lot"))
        .join(intervals, ["stream", "cell"])
        .where(col("lot").between(col("first"), col("last")))
        .drop("cell", "first", "last")
    )


def _queue_key(seed: int) -> dict[str, Column]:
    """Return the key columns for a document's source and its seeded order within that source."""
    seeded_hash = xxhash64(lit(seed), "doc_id", "text")
    return {
        "stream": _null_safe_source_key("source"),
        "lot": seeded_hash,
        "text_hash": F.hash("text"),
    }


def _null_safe_source_key(source_col: str) -> Column:
    """Build a join key that is non-null even when the source is null."""
    return concat_ws(":", lit("source"), source_col)


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, schedule and cumulative `demand` per schedule point."""
    source_sizes = doc_sizes.groupBy("stream").agg(
        F.sum("words").alias("source_size"), count("*").alias("documents")
    )
    source_weights = schedules.groupBy(
        _null_safe_source_key("source").alias("stream")
    ).agg(F.max(col("weights").cast("array<double>")).alias("weights"))
    sources, metrics = stage_with_metrics(
        source_sizes.join(source_weights, "stream", "left")
        .withColumn("weights", _pad_and_clip_weights(col("weights")))
        .withColumn("demand", _cumulative_weights(col("weights"))),
        words=zeroifnull(F.sum("source_size")),
    )
    weight = element_at("demand", -1) / (array_size("demand") - 1)
    cap = max_epochs * col("source_size")
    scale = _solve_words_per_weight(
        sources.where(weight > 0), weight, cap, budget_share * metrics["words"]
    )
    return sources.withColumn("target", least(scale * weight, cap.cast("double")))


def _pad_and_clip_weights(weights: Column) -> Column:
    padded = when(array_size(weights) > 1, weights).otherwise(
        array_repeat(get(weights, 0), 2)
    )
    return transform(padded, lambda weight: greatest(weight, lit(0.0)))


def _cumulative_weights(weights: Column) -> Column:
    """Integrate the schedule up to each point, using the trapezoidal rule with unit spacing."""

    def append_area(acc: Column, i: Column) -> Column:
        return array_append(acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2)

    initial = array(lit(0.0)).cast("array<double>")
    return aggregate(sequence(lit(1), array_size(weights) - 1), initial, append_area)


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _schedule_position(fraction: Column) -> Column:
    """Return the training position at which a source reaches `fraction` (> 0) of its target."""
    weights = col("weights")
    demand = col("demand")
    target_demand = fraction * element_at(demand, -1)

    def solve_in_segment(i: Column) -> Column:
        intercept = weights[i]
        slope = weights[i + 1] - weights[i]
        remaining = target_demand - demand[i]
        # Solve intercept * x + slope * x^2 / 2 = remaining in a form that allows a zero slope.
        root = sqrt(greatest(intercept * intercept + 2 * slope * remaining, lit(0.0)))
        return (i + 2 * remaining / (intercept + root)) / (array_size(demand) - 1)

    return let(
        array_size(F.filter(demand, lambda x: x < target_demand)) - 1, solve_in_segment
    )
