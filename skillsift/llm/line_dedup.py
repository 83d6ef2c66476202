"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Two lines within edit distance k become equal after deleting up to k characters from each, so near
duplicates can be found by joining on the hashes of these deletion variants (Bocek, Hunt and
Stiller, "FastSS", 2007).

A line has one variant per character. For a single edit, most are pruned without being generated:
whole blocks are deleted first, and only a block whose deletion makes two lines equal can contain
the edit. These candidate blocks are split until they are short, and only then expanded into
character-level variants.

This module uses only native Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    flatten,
    floor,
    inline,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skillsift.llm.columns import (
    ROW_KEY,
    WORD_PATTERN,
    attach,
    digest,
    select_keyed_texts,
    let,
)
from skillsift.llm.steps import settled, keep_duplicate_keys
from skillsift.operators.sieve import bitmap_prefilter
from skillsift.operators.staging import allow_skew_join, stage, stage_with_metrics

_LINE_KEY = [*ROW_KEY, "line_no"]

# Blocks are split into `_BLOCK_SPLIT_FACTOR` parts until none is longer than
# `_SHORT_BLOCK_LENGTH` characters.
_BLOCK_SPLIT_FACTOR = 8
_SHORT_BLOCK_LENGTH = 64


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines, adding `kept_text`, `n_lines` and removal counts `n_exact` and `n_near`.

    A line is removed if an earlier input line, ordered by doc_id and then line number, is within
    `max_edits` character insertions, deletions or substitutions. Lines are delimited by `\\n` and
    may have any length. Setting `max_edits` above 1 generates length ** `max_edits` variants per
    line, which is only practical for short lines.

    Lines without words are always kept. Null text stays null and has no lines. Rows with a null id
    are left unchanged and do not affect other rows. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. Empty
    input gives empty output. Texts are never truncated. Other columns are preserved unless they
    share a name with an output column.
    """
    return attach(
        docs, _find_duplicate_lines(select_keyed_texts(docs), max_edits), _rebuild_text
    )


@settled
def _find_duplicate_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the line numbers to remove and the near-duplicate count for each affected document."""
    half_hashes = _block_context_hashes(lit(0), col("line"), 2)["context"].alias(
        "halves"
    )
    line_hashes = stage(
        _explode_lines(texts).select(
            "place", digest("line").alias("digest"), half_hashes
        )
    )
    first_occurrences = stage(
        line_hashes.groupBy("digest").agg(
            F.min("place").alias("place"),
            first("halves").alias("halves"),
            count("*").alias("copies"),
        )
    )
    duplicate_groups = first_occurrences.where(col("copies") > 1).select(
        "digest", col("place").alias("first")
    )
    exact_duplicates = line_hashes.join(duplicate_groups, "digest").where(
        col("place") > col("first")
    )
    removed = exact_duplicates.select("place.*", lit(False).alias("is_near"))
    if max_edits:
        blocks = (
            _find_candidate_blocks(texts, first_occurrences)
            if max_edits == 1
            else _lines_as_blocks(texts, first_occurrences)
        )
        near_duplicates = _find_near_duplicate_lines(blocks, max_edits)
        removed = removed.union(near_duplicates.select("place.*", lit(True)))
    return removed.groupBy(*ROW_KEY).agg(
        collect_set("line_no").alias("line_nos"), count_if("is_near").alias("n_near")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return (place, line) for each line containing a word. `place` sorts in corpus order."""
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(col("line").rlike(WORD_PATTERN)).select(
        struct(*_LINE_KEY).alias("place"), "line"
    )


def _block_context_hashes(context: Column, text: Column, num_blocks: int) -> Column:
    """Split `text` into about `num_blocks` structs of a `block` and its hashed `context`.

    Two texts within one edit share a context (the text around a block), and the corresponding
    blocks have the same edit distance as the texts. This requires both to be split the same way, so
    the block width is derived from the shorter text's length, rounded down. Each text is split as
    both the shorter and the longer of a pair, which usually gives the same width. A short text
    yields a single block.
    """

    def split_text(length: Column) -> Column:
        def block_width(shorter_length: Column) -> Column:
            rounded = floor(shorter_length / 16).cast("int") * (16 // num_blocks)
            return when(2 * shorter_length >= _SHORT_BLOCK_LENGTH, rounded).otherwise(0)

        def build_blocks(step: Column) -> Column:
            size = length - (num_blocks - 1) * step

            def build_block(i: Column) -> Column:
                prefix = substring(text, 1, i * step)
                suffix = substring(text, i * step + size + 1, length)
                return struct(
                    xxhash64(context, step, i, prefix, suffix).alias("context"),
                    substring(text, i * step + 1, size).alias("block"),
                )

            last_idx = when(step > 0, num_blocks - 1).otherwise(0)
            return transform(sequence(lit(0), last_idx), build_block)

        widths = array_distinct(array(block_width(length - 1), block_width(length)))
        return flatten(transform(widths, build_blocks))

    return let(F.length(text), split_text)


def _find_candidate_blocks(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return (place, context, block) for short blocks whose context also occurs in another line."""
    half_hashes = first_occurrences.select("place", explode("halves").alias("context"))
    candidates = stage(keep_duplicate_keys(half_hashes, "context"))
    lines = _explode_lines(
        bitmap_prefilter(texts, candidates.select("place.*"), ROW_KEY)
    )
    lines = lines.join(candidates, "place", "left_semi")
    blocks = lines.select(
        "place", inline(_block_context_hashes(lit(0), col("line"), 2))
    )
    blocks = blocks.join(candidates, ["context", "place"], "left_semi")
    while True:
        blocks, metrics = stage_with_metrics(blocks, longest=F.max(F.length("block")))
        if (metrics["longest"] or 0) <= _SHORT_BLOCK_LENGTH:
            return blocks
        sub_blocks = _block_context_hashes(
            col("context"), col("block"), _BLOCK_SPLIT_FACTOR
        )
        blocks = keep_duplicate_keys(
            blocks.select("place", inline(sub_blocks)), "context"
        )


def _lines_as_blocks(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    lines = _explode_lines(texts).join(first_occurrences, "place", "left_semi")
    return stage(
        lines.select("place", lit(0).alias("context"), col("line").alias("block"))
    )


def _find_near_duplicate_lines(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier, non-identical line.

    A variant's deletion positions (`gaps`) bound the edit distance between its source lines. Among
    lines with the same variant and gaps, it is therefore enough to compare against the earliest.
    """
    variants = _generate_deletion_variants(blocks, max_edits)
    earliest = variants.groupBy("key", "gaps").agg(
        F.min(struct("place", "context", "block")).alias("earlier")
    )
    return (
        variants.drop("gaps")
        .join(allow_skew_join(earliest.drop("gaps")).hint("merge"), "key")
        .where(col("earlier.place") < col("place"))
        .where(col("earlier.context") == col("context"))
        .where(levenshtein("earlier.block", "block", max_edits) >= 0)
        .select("place")
        .distinct()
    )


def _generate_deletion_variants(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row for each way of deleting up to `max_edits` characters from a block.

    `key` is the hash of the context and variant, and `gaps` holds the deletion positions.
    """
    empty_gaps = array().cast("array<int>")
    variant_dfs = [blocks.withColumns({"variant": col("block"), "gaps": empty_gaps})]
    for _ in range(max_edits):
        start_pos = coalesce(array_max("gaps"), lit(1))
        next_variant = overlay("variant", lit(""), "at", 1)
        variant_dfs.append(
            variant_dfs[-1]
            .where(start_pos <= F.length("variant"))
            .withColumn("at", explode(sequence(start_pos, F.length("variant"))))
            .withColumns(
                {"variant": next_variant, "gaps": array_append("gaps", col("at"))}
            )
            .drop("at")
        )
    join_key = xxhash64("context", "variant").alias("key")
    return reduce(DataFrame.union, variant_dfs).select(
        "place", "context", "block", "gaps", join_key
    )


def _rebuild_text(removed: Column) -> Column:
    line_nos = removed["line_nos"]
    n_near = zeroifnull(removed["n_near"])

    def build_result(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), array_size(lines) - 1), line_nos)
        deduped_text = concat_ws(
            "\n", transform(kept_line_nos, lambda line_no: lines[line_no])
        )
        return struct(
            when(line_nos.isNull(), col("text"))
            .otherwise(deduped_text)
            .alias("kept_text"),
            zeroifnull(array_size(lines)).cast("bigint").alias("n_lines"),
            (zeroifnull(array_size(line_nos)) - n_near).alias("n_exact"),
            n_near.alias("n_near"),
        )

    return let(split("text", "\n"), build_result)
