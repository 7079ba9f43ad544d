"""Tests for URL filtering. The URLs and rules built here are synthetic."""

import random
import re

import pandas as pd
import pytest

from exitcast.llm import joins, queries, url_filter
from tests.llm.support import collect_sorted_rows, table, with_clashing_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_url_decision(url: str | None, rules) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]+", lambda letters: letters[0].lower(), host)
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == "block",
            domain + path_prefix,
            verdict,
        )
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


@pytest.mark.parametrize(("prefix_bytes", "max_broadcast_rows"), [(4, 10_000), (1, -1)])
def test_verdicts_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, prefix_bytes, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)

    def make_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def make_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("/xX字", k=rng.randrange(max_length)))

    rules = [
        (make_host(), make_path(4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    hosts = [make_host().upper() if i % 9 == 0 else make_host() for i in range(900)]
    urls = [
        f"http://{host}{make_path(6)}{rng.choice(['', '?x/', '#/'])}" for host in hosts
    ]
    pages = table(spark, enumerate(urls), PAGES)
    result = url_filter.classify_urls(
        pages, table(spark, rules, RULES), prefix_bytes=prefix_bytes
    )
    assert sorted(result.collect()) == [
        (i, *reference_url_decision(url, rules)) for i, url in enumerate(urls)
    ]


def test_handles_edge_case_rows_and_rules(spark):
    valid_rules = [
        ("org", "/", "allow"),
        ("x.org", "/a", "allow"),
        ("x.org", "/a", "block"),
        ("y.net", "", "block"),
    ]
    raw_rules = [
        *valid_rules[:3],
        valid_rules[0],
        ("Y.NET", None, " Block"),
        (None, "/", "block"),
        ("org", "/a/b/c/d", None),
    ]
    urls = [
        None,
        "",
        "x.org/a",
        "http://x.org",
        "://x.org/a",
        "a://borg/",
        "a://x.org:1/a",
        "a://y.net?//",
    ]
    urls += ["a://b://x.org/a"]
    urls += ["a://" + "x." * 50_000 + "org/a/b/c/d" + "\n/" * 50_000]
    rows = [*enumerate(urls), (None, urls[4]), (4, urls[4])]
    pages = with_clashing_columns(table(spark, rows, PAGES)).selectExpr(
        "*", "1 AS host", "1 AS verdict", "1 AS stem"
    )
    result = url_filter.classify_urls(
        pages, with_clashing_columns(table(spark, raw_rules, RULES))
    )
    assert collect_sorted_rows(result) == sorted(
        ((page_id, *reference_url_decision(url, valid_rules)) for page_id, url in rows),
        key=repr,
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        url_filter.classify_urls(
            table(spark, [], PAGES), table(spark, queries.URL_RULES, RULES)
        ).collect()
        == []
    )
    result = url_filter.classify_urls(
        table(spark, [(1, "a://b/c")], PAGES), table(spark, [], RULES), default="block"
    )
    assert result.collect() == [(1, "b", "/c", None, "block")]


def test_verdicts_match_reference_on_sample_pages(spark, data_dir):
    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    expected = [
        (row.page_id, *reference_url_decision(row.url, queries.URL_RULES))
        for row in pages.itertuples()
    ]
    assert sorted(queries.url_verdicts(spark, data_dir).collect()) == sorted(expected)
