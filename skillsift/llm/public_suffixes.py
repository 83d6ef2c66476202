"""Extract the public suffix and registered domain from host names.

Rules use Public Suffix List syntax: `co.uk` is a literal suffix, the wildcard `*.ck` matches every
name directly under `ck`, and `!www.ck` is an exception to it. Exceptions take precedence, followed
by the longest match. If no rule matches, the suffix is the last label.
"""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

# Common second-level labels under country-code TLDs, and hosting providers that issue subdomains.
_SECOND_LEVEL_LABELS = "ac co com edu go gob gouv gov mil ne net or org".split()
_HOSTING_SUFFIXES = """
    appspot.com azurewebsites.net blogspot.com cloudfront.net github.io gitlab.io herokuapp.com
    netlify.app pages.dev readthedocs.io vercel.app web.app wordpress.com
""".split()


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a DataFrame with a `rule` column."""
    rule = lower(regexp_extract("value", r"^(?!//)\S+", 0)).alias("rule")
    return spark.read.text(path).select(rule).where(col("rule") != "")


def default_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return an approximation of the Public Suffix List.

    It covers common second-level labels under every two-letter TLD, plus hosting suffixes.
    """
    country_codes = map("".join, product(ascii_lowercase, repeat=2))
    rules = [
        *map(".".join, product(_SECOND_LEVEL_LABELS, country_codes)),
        *_HOSTING_SUFFIXES,
    ]
    return spark.createDataFrame(pa.table({"rule": rules}))


def with_domain(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the registered `domain` and public `suffix`. Input rows must be unique by `host`.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    is_exception = col("rule").startswith("!")
    n_suffix_labels = (
        array_size(split("rule", r"\.")) - is_exception.cast("int")
    ).alias("labels")
    parsed_rules = rules.select(
        regexp_replace("rule", r"^(!|\*\.)", "").alias("ending"),
        struct(is_exception, n_suffix_labels).alias("match"),
    )
    max_labels = parsed_rules.agg(F.max("match.labels")).first()[0] or 0

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    n_host_labels = array_size(split(hostname, r"\."))
    candidates = transform(
        sequence(lit(1), least(n_host_labels, lit(max_labels + 1))), last_labels
    )
    suffix_length = coalesce("match.labels", lit(1))
    is_ip = hostname.rlike(r"^([\d.]+$|\[)")
    return (
        hosts.withColumn("ending", explode(candidates))
        .join(parsed_rules, "ending", "left")
        .groupBy(*hosts.columns)
        .agg(
            F.max(when(col("match.labels") <= n_host_labels, col("match"))).alias(
                "match"
            )
        )
        .select(
            *hosts.columns,
            when(is_ip, hostname)
            .otherwise(last_labels(suffix_length + 1))
            .alias("domain"),
            when(is_ip, "").otherwise(last_labels(suffix_length)).alias("suffix"),
        )
    )
