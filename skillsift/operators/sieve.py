"""Prefilter the large side of a join to reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from skillsift.operators.staging import force_shuffle_join

_BITMAP_WORDS = 1 << 20


def bitmap_prefilter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, so a later join does not shuffle them.

    The filter is a broadcast bitmap of hashed keys with at most `_BITMAP_WORDS` rows.
    """
    return _join_bitmap(df, keys_df, key_cols, "left_semi")


def bitmap_anti_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that `bitmap_prefilter` drops. None of their keys is in `keys_df`."""
    return _join_bitmap(df, keys_df, key_cols, "left_anti")


def semi_join(df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in `keys_df`, prefiltering to minimize the shuffle."""
    return bitmap_prefilter(df, keys_df, key_cols).join(
        keys_df.select(*key_cols), list(key_cols), "left_semi"
    )


def semi_join_narrow(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, for a few narrow rows per key. Broadcasts the bitmap but not the keys."""
    return bitmap_prefilter(df, keys_df, key_cols).join(
        force_shuffle_join(keys_df.select(*key_cols)), list(key_cols), "left_semi"
    )


def _join_bitmap(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    word_index = pmod(shiftright(xxhash64(*key_cols), 6), lit(_BITMAP_WORDS))
    bit_index = pmod(xxhash64(*key_cols), lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bitmask.alias("sieve_bits")
    )
    is_bit_set = (word_index == col("sieve_word")) & (
        getbit("sieve_bits", bit_index) == 1
    )
    return df.join(broadcast(bitmap), is_bit_set, how)
