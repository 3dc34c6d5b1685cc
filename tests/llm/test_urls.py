"""Tests for URL rules: hand-written cases for explicit rules, brute force for mined rules."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from stowage.llm.urls import (
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_rules,
    seed_labels,
    url_tokens,
)
from stowage.session import create_small_dataframe
from tests.llm.texts import add_conflicting_columns
from tests.support import assert_rows_equal

URL_RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("tie.org", "/", "allow"),
    ("tie.org", "/", "block"),
    (None, "/", "block"),
]

# URLs are blocked only when "free" and "prize" appear together.
LABELLED_URLS = [
    (
        f"http://{host}.example/{path}/{i}",
        "block" if host + path == "freeprize" else "allow",
    )
    for host, path, i in product(
        ("free", "news", "shop"), ("prize", "story"), range(10)
    )
]


@pytest.fixture(scope="module")
def listed(spark):
    return create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )


@pytest.fixture(scope="module")
def mined(spark):
    edge_case_rows = [
        (None, "block"),
        ("http://free.example/", None),
        *LABELLED_URLS[:5],
    ]
    return mine_rules(
        create_small_dataframe(
            spark, LABELLED_URLS + edge_case_rows, "url string, verdict string"
        )
    )


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_classify_urls_returns_host_path_rule_and_verdict(
    spark, settings, listed, mined, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    long_host = "a." * 5_000 + "com"
    expected = [
        (
            "https://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.org#y://z/", "É.org", "", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        ("http://free.org/big-prize", "free.org", "/big-prize", None, "block"),
        ("http://free.org/big-prize", "free.org", "/big-prize", None, "block"),
        ("http://free.com/prize", "free.com", "/prize", "com/", "allow"),
        ("http://prize.org/free", "prize.org", "/free", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "com/", "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [row[0] for row in expected]), "host", "verdict", "tokens"
    )
    columns = "url", "host", "path", "rule", "verdict", "tokens"
    classified_df = classify_urls(pages_df, listed, mined).select(*columns)
    assert_rows_equal(classified_df, [(*row, "extra") for row in expected])


def mine_minimal_confident_rules(labelled_df):
    rows = labelled_df.select(url_tokens(col("url")), "verdict").collect()
    itemset_counts, rule_counts = Counter(), Counter()
    for tokens, verdict in rows:
        for size in range(1, len(tokens) + 1):
            for itemset in map(frozenset, combinations(tokens, size)):
                itemset_counts[itemset] += 1
                rule_counts[itemset, verdict] += 1
    confident_rules = {
        rule: n
        for rule, n in rule_counts.items()
        if n >= max(5, 0.9 * itemset_counts[rule[0]])
    }
    return [
        (sorted(tokens), verdict, count / itemset_counts[tokens], count / len(rows))
        for (tokens, verdict), count in confident_rules.items()
        if not any((tokens - {token}, verdict) in confident_rules for token in tokens)
    ]


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, mined):
    labelled_df = create_small_dataframe(
        spark, LABELLED_URLS, "url string, verdict string"
    )
    expected = mine_minimal_confident_rules(labelled_df)
    assert (["host:free", "path:prize"], "block", 1.0, 10 / 60) in expected
    assert_rows_equal(mined.drop("anchor"), expected)


@pytest.mark.parametrize("basket_size", [4, 10])
def test_rules_do_not_depend_on_basket_size(spark, basket_size):
    rng = random.Random(1)
    rows = [("no tokens", "block")]
    for i in range(300):
        words = rng.sample("abcdef", rng.randint(1, 6))
        is_blocked = ({"a", "b", "c"} <= {*words} or {"e", "f"} <= {*words}) != (
            rng.random() < 0.06
        )
        rows.append(
            (f"http://site/{'/'.join(words)}#{i}", "block" if is_blocked else "allow")
        )
    labelled_df = create_small_dataframe(spark, rows, "url string, verdict string")
    expected = mine_minimal_confident_rules(labelled_df)
    assert {len(tokens) for tokens, *_ in expected} >= {2, 3}
    assert_rows_equal(
        mine_rules(labelled_df, basket_size=basket_size).drop("anchor"), expected
    )


def test_long_urls_do_not_cause_combinatorial_explosion(spark):
    words = [first + second for first, second in product("abcdefgh", repeat=2)]
    rows = [(f"http://long.example/{'/'.join(words)}/{i}", "block") for i in range(10)]
    mixed_label_rows = [
        (f"http://mixed.example/?{'&'.join(words)}#{i}", ("allow", "block")[i % 2])
        for i in range(10)
    ]
    labelled_df = create_small_dataframe(
        spark, rows + mixed_label_rows + LABELLED_URLS, "url string, verdict string"
    )
    block_rules_df = (
        mine_rules(labelled_df).filter("verdict = 'block'").select("tokens")
    )
    single_token_rules = [
        ([token],) for token in ("host:long", *(f"path:{word}" for word in words))
    ]
    assert_rows_equal(
        block_rules_df, [*single_token_rules, (["host:free", "path:prize"],)]
    )


def test_seed_labels(spark, listed):
    expected = [
        ("http://best-casino.org/", "block"),
        ("http://example.com/en/1", "block"),
        ("http://alphabets.org/casino", "allow"),
        (None, "allow"),
    ]
    assert_rows_equal(
        seed_labels(make_pages_df(spark, [url for url, _ in expected]), listed),
        expected,
    )


def test_handles_empty_inputs(spark, listed):
    empty_df = make_pages_df(spark, [])
    rules_df = mine_rules(seed_labels(empty_df, listed))
    assert (
        rules_df.isEmpty()
        and rules_df.schema
        == create_small_dataframe(spark, [], MINED_RULES_SCHEMA).schema
    )
    assert classify_urls(empty_df, listed, rules_df).isEmpty()
    unmatched_df = classify_urls(
        make_pages_df(spark, ["http://a.com/"]), listed.limit(0), rules_df
    )
    assert unmatched_df.first().verdict == "allow"


def test_keeps_low_support_block_rules_with_imbalanced_labels(spark):
    rows = [(f"http://news.example/{i}", "allow") for i in range(5_000)]
    for host, verdict in (("casino", "block"), ("blog", "allow")):
        rows += [(f"http://{host}.example/{i}", verdict) for i in range(6)]
    rules_df = mine_rules(
        create_small_dataframe(spark, rows, "url string, verdict string")
    )
    low_support_df = rules_df.filter("anchor IN ('host:casino', 'host:blog')").select(
        "tokens", "verdict"
    )
    assert_rows_equal(low_support_df, [(["host:casino"], "block")])


def test_banned_host_is_blocked_without_mined_rule(spark, listed, mined):
    expected = [
        ("http://casino.org/story", "block"),
        ("http://casino.com/", "allow"),
        ("http://news.org/casino", "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, _ in expected]), listed, mined, ["casino"]
    )
    assert_rows_equal(classified_df.select("url", "verdict"), expected)
