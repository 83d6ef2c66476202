"""Tests for the URL filter using synthetic URLs and labels."""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from skillsift.llm.public_suffixes import (
    read_suffix_rules,
    default_suffix_rules,
    with_domain,
)
from skillsift.llm.queries import CORPUS_SCHEMAS, URL_RULES, url_verdicts
from skillsift.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    filter_urls,
    host_reputation,
)
from tests.support import (
    create_arrow_table,
    create_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def create_pages_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def create_labelled_pages_df(spark, counts):
    """Build labelled pages from per-host (bad, good) counts, plus one null-label page per host."""
    rows = [
        (f"http://{host}/", label)
        for host, (bad, good) in counts.items()
        for label in [1] * bad + [0] * good + [None]
    ]
    return create_df(spark, "url string, bad bigint", rows)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 10**6
    expected = {
        "https://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org/fr/?u=http://b.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/", "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = filter_urls(
        create_pages_df(spark, [*expected] * 2),
        create_labelled_pages_df(spark, {}),
        URL_RULES,
    )
    rows = collect_sorted_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_hosts_with_few_labels_fall_back_to_domain_reputation(spark):
    counts = {f"{n}.spam.co.uk": (29, 1) for n in range(30)}
    counts |= {f"{n}.site{n % 4}.co.uk": (2, 28) for n in range(24)}
    counts |= {"unlucky.site0.co.uk": (2, 0), "hacked.site0.co.uk": (95, 5)}
    counts |= {"honest.spam.co.uk": (0, 30)}
    expected = {
        "http://new.spam.co.uk/": "block",
        "http://new.spam.co.uk/fr/": "allow",
        "http://honest.spam.co.uk/": "allow",
        "http://unlucky.site0.co.uk/": "allow",
        "http://hacked.site0.co.uk/": "block",
        "http://unknown.test/": "allow",
        "http://unknown.test/tie": "block",
    }
    rules = [
        UrlRule("allow", "uk", "/fr/"),
        *(UrlRule(v, "test", "/tie") for v in ("allow", "block")),
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, expected), create_labelled_pages_df(spark, counts), rules
    )
    assert dict(collect_sorted_tuples(verdicts_df, "url", "verdict")) == expected


def test_single_host_pages_are_not_double_counted(spark):
    urls = ["http://u@www.a.co.uk.:80/", "http://10.0.0.1/"]
    rows = collect_dicts(
        host_reputation(
            create_pages_df(spark, urls),
            create_labelled_pages_df(spark, {"x.y.com": (3, 5)}),
        )
    )
    by_host = {row["host"]: row for row in rows}
    assert by_host["x.y.com"]["bad_share"] == pytest.approx((3 + 1) / (8 + 2))
    assert by_host["x.y.com"]["bad_share_floor"] == pytest.approx(0.16875, abs=0.001)
    domain_suffix_pairs = {(row["domain"], row["suffix"]) for row in rows}
    assert domain_suffix_pairs == {
        ("y.com", "com"),
        ("a.co.uk", "co.uk"),
        ("10.0.0.1", ""),
    }


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_beta_lower_bound_meets_confidence_level(spark, confidence):
    weights = [0.01, 0.1, 0.25, 0.5, 1.0, 1.2, 2.0, 4.0, 30.0, 1e6]
    shapes_df = spark.createDataFrame(
        product(weights, weights), "bad double, good double"
    )
    bounds_df = shapes_df.withColumn(
        "floor", beta_lower_bound(shapes_df.bad, shapes_df.good, confidence)
    )
    rng = np.random.default_rng(3)
    for bad, good, lower_bound in collect_sorted_tuples(bounds_df):
        coverage = (rng.beta(bad, good, 100_000) >= lower_bound).mean()
        assert coverage > confidence - 0.01
        assert coverage < confidence + 0.01 or min(bad, good) < 1


@pytest.mark.parametrize(("bad_pages", "verdict"), [(3, "allow"), (4, "block")])
def test_blocking_host_requires_minimum_confidence(spark, bad_pages, verdict):
    """With n bad pages and no good pages, P(bad share > 0.5) = 1 - 2^-(n + 1)."""
    labelled_df = create_labelled_pages_df(spark, {"a.test": (bad_pages, 0)})
    assert (
        filter_urls(create_pages_df(spark, ["http://a.test/"]), labelled_df)
        .first()
        .verdict
        == verdict
    )


def test_url_verdicts_classifies_every_page(spark, sample_data):
    rows = collect_dicts(url_verdicts(spark, sample_data))
    ids = sorted(row["page_id"] for row in read_table_rows(sample_data, "pages"))
    assert sorted(row["page_id"] for row in rows) == ids
    assert {row["verdict"] for row in rows} == {"allow", "block"}
    assert all(0 <= row["bad_share_floor"] < row["bad_share"] < 0.5 for row in rows)


def test_url_verdicts_blocks_injected_spam_host(spark, sample_data, tmp_path):
    rows = [tuple(row.values()) for row in read_table_rows(sample_data, "pages")]
    rows += [(-n, f"http://junk.github.io/{n}", "<p>buy now</p>") for n in range(1, 41)]
    rows += [(-41, "http://junk.github.io/new", None)]
    rows += [(-42 - n, f"http://fine.github.io/{n}", rows[n][2]) for n in range(4)]
    pq.write_table(
        create_arrow_table(CORPUS_SCHEMAS["pages"], rows), tmp_path / "pages.parquet"
    )
    blocked_df = url_verdicts(spark, str(tmp_path)).where(
        "rule IS NULL AND verdict = 'block'"
    )
    assert collect_sorted_tuples(blocked_df, "host") == [("junk.github.io",)] * 41


def test_longest_suffix_applies_unless_exception_rule_matches(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// comment\n\n*.ck\n!www.ck\nblog.co.uk  remark\n"
    )
    rules_df = read_suffix_rules(spark, str(tmp_path / "list.dat")).union(
        default_suffix_rules(spark)
    )
    domains = {
        f"www.a.{suffix}": f"a.{suffix}"
        for suffix in ("com.cn", "gov.uk", "ne.jp", "github.io")
    }
    domains |= {
        "x.a.b.ck": "a.b.ck",
        "x.www.ck": "www.ck",
        "x.a.blog.co.uk": "a.blog.co.uk",
    }
    domains |= {"x.a.com": "a.com", "ck": "ck", "": ""}
    hosts_df = create_df(spark, "host string", [(host,) for host in domains])
    assert (
        dict(collect_sorted_tuples(with_domain(hosts_df, rules_df), "host", "domain"))
        == domains
    )


def test_host_reputation_matches_reference_implementation(spark):
    rng = random.Random(19)
    paths = product(["com", "org"], "abc", "xyz")
    counts = {path: (rng.randrange(9), rng.randrange(20)) for path in paths}

    def count_pages(node):
        subtree_counts = [
            host_counts
            for path, host_counts in counts.items()
            if path[: len(node)] == node
        ]
        return sum(bad for bad, _ in subtree_counts), sum(map(sum, subtree_counts))

    posteriors = {(): (count_pages(())[0] + 1, count_pages(())[1] + 2)}
    for depth in (1, 2, 3):
        nodes = {
            path[:depth]: (*count_pages(path[:depth]), *posteriors[path[: depth - 1]])
            for path in counts
        }
        residual_stats = [
            (bad - n * a / w, n * a / w * (1 - a / w), n)
            for bad, n, a, w in nodes.values()
        ]
        rho = sum(residual**2 - v for residual, v, _ in residual_stats) / sum(
            v * (n - 1) for _, v, n in residual_stats
        )
        for node, (bad, n, a, w) in nodes.items():
            max_strength = 2 * 2 if depth == 2 else 1000
            prior_strength = min(
                max(1 / rho - 1, 2) if rho > 0 else 1000, max_strength, w - n
            )
            posteriors[node] = (
                prior_strength * (a - bad) / (w - n) + bad,
                prior_strength + n,
            )

    labelled_df = create_labelled_pages_df(
        spark,
        {".".join(path[::-1]): host_counts for path, host_counts in counts.items()},
    )
    actual = dict(
        collect_sorted_tuples(
            host_reputation(create_pages_df(spark, []), labelled_df),
            "host",
            "bad_share",
        )
    )
    expected = {
        ".".join(path[::-1]): posteriors[path][0] / posteriors[path][1]
        for path in counts
    }
    assert actual == pytest.approx(expected)
