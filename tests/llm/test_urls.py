"""Tests for manual and mined URL rules. All sites are fictional."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from haulbook.llm import plans
from haulbook.llm.urls import classify_urls, mine_block_rules
from tests.llm.corpus import collect_sorted_by_id, table, write_corpus

URL_CASES = {
    "https://WWW.Example.ORG/es/7?x=/": (
        "www.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/12#a": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://casino.org/win": ("casino.org", "/win", "org/", "allow"),
    "https://casino.net/win": ("casino.net", "/win", None, "block"),
    f"https://casino.net/{'a/' * 30_000}win": (
        "casino.net",
        f"/{'a/' * 30_000}win",
        None,
        "block",
    ),
    "https://win.net/casino": ("win.net", "/casino", None, "allow"),
    "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://É.org?q": ("É.org", "", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_manual_rule_and_falls_back_to_mined_rules(spark):
    rules = [(["host:casino", "path:win"], 0.1, 1.0)]
    mined_rules = spark.createDataFrame(
        rules, "tokens array<string>, support double, confidence double"
    )
    pages = table(spark, "pages", [*enumerate(URL_CASES)] * 2).withColumns(
        {"rule": lit(1), "mined_rule": lit(2)}
    )
    rows = collect_sorted_by_id(
        classify_urls(pages.withColumn("tokens", lit(3)), plans.URL_RULES, mined_rules),
        "page_id",
    )
    assert rows[::2] == rows[1::2]
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows[::2]
    ] == list(URL_CASES.values())


def test_mined_rules_match_brute_force_search(spark):
    rng = random.Random(1)
    rows = [(None, True), ("https://a/", None)]
    baskets = [(set(), True)]
    for _ in range(400):
        host = rng.choice("abcd")
        folder = rng.choice("efg")
        page = rng.choice("hij")
        blocked = host == "a" or (host, folder) == ("b", "e") or rng.random() < 0.3
        rows.append((f"https://{host}.test/{folder}/{page}", blocked))
        baskets.append(
            ({f"host:{host}", "host:test", f"path:{folder}", f"path:{page}"}, blocked)
        )
    strong_rules = {}
    for rule in {
        rule
        for tokens, _ in baskets
        for size in range(1, 5)
        for rule in combinations(sorted(tokens), size)
    }:
        matched_labels = [
            blocked for tokens, blocked in baskets if tokens.issuperset(rule)
        ]
        if (
            sum(matched_labels) >= 5
            and sum(matched_labels) / len(matched_labels) >= 0.7
        ):
            strong_rules[rule] = pytest.approx(
                (
                    sum(matched_labels) / len(baskets),
                    sum(matched_labels) / len(matched_labels),
                )
            )
    minimal_rules = {
        r: v
        for r, v in strong_rules.items()
        if not strong_rules.keys() & set(combinations(r, len(r) - 1))
    }
    mined_rules = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean"), min_confidence=0.7
    ).collect()
    assert {
        tuple(row.tokens): (row.support, row.confidence) for row in mined_rules
    } == minimal_rules
    assert {("host:a",), ("host:b", "path:e")} <= minimal_rules.keys()


def test_mining_avoids_combinatorial_explosion_on_frequent_long_url(spark):
    rows = [
        ("https://spam.test/" + "/".join(map(str, range(60))), True),
        ("https://fine.test/", False),
    ] * 20
    mined_rules = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    tokens = ["host:spam", *(f"path:{n}" for n in range(60))]
    assert sorted(map(tuple, mined_rules.collect())) == [
        ([token], 0.5, 1.0) for token in sorted(tokens)
    ]
    assert (
        classify_urls(
            table(spark, "pages", [(1, "https://spam.test/other")]), [], mined_rules
        )
        .first()
        .verdict
        == "block"
    )


def test_mines_separate_rules_for_tokens_that_always_cooccur(spark):
    path = "/".join(map(str, range(60)))
    rows = [
        (f"https://a.b/{path}", True),
        (f"https://c/{path}", False),
        ("https://a.b/", False),
    ] * 20
    mined_rules = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    ).collect()
    assert sorted(row.tokens for row in mined_rules) == sorted(
        [f"host:{h}", f"path:{n}"] for h in "ab" for n in range(60)
    )


@pytest.mark.parametrize(
    "options", [{}, {"basket_tokens": 12}], ids=["by levels", "by growth"]
)
def test_each_search_strategy_finds_all_minimal_rules_for_long_urls(spark, options):
    rng = random.Random(2)
    paths = [set(rng.sample("abcdefghijk", rng.randint(4, 10))) for _ in range(120)]
    baskets = [
        (path, path >= set("abc") or rng.random() < 0.4) for path in paths + paths[:30]
    ]
    minimal_rules = {}
    for rule in (
        rule for size in range(1, 11) for rule in combinations("abcdefghijk", size)
    ):
        matched_labels = [blocked for path, blocked in baskets if path.issuperset(rule)]
        if (
            sum(matched_labels) >= 5
            and sum(matched_labels) / len(matched_labels) >= 0.9
            and not any(map(set(rule).issuperset, minimal_rules))
        ):
            minimal_rules[rule] = (
                [f"path:{t}" for t in rule],
                sum(matched_labels) / len(baskets),
                sum(matched_labels) / len(matched_labels),
            )
    rows = [
        ("https://test/" + "/".join(sorted(path)), blocked) for path, blocked in baskets
    ]
    mined_rules = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean"), **options
    )
    assert sorted(map(tuple, mined_rules.collect())) == sorted(minimal_rules.values())
    assert max(map(len, minimal_rules)) > 3


def test_plan_blocks_unlabelled_pages_matching_mined_rules(spark, tmp_path):
    pages = [
        (n, f"https://{'casino' if n % 2 else 'news'}.example.net/en/{n}")
        for n in range(30)
    ]
    labelled_urls = spark.createDataFrame(
        [(url, n % 2 == 1) for n, url in pages[:20]], "url string, blocked boolean"
    )
    rows = collect_sorted_by_id(
        plans.classify_pages(spark, write_corpus(tmp_path, pages=pages), labelled_urls),
        "page_id",
    )
    assert [row["verdict"] for row in rows] == ["allow", "block"] * 15


def test_plan_runs_on_empty_tables(spark, tmp_path):
    labelled_urls = spark.createDataFrame([], "url string, blocked boolean")
    assert plans.classify_pages(spark, write_corpus(tmp_path), labelled_urls).isEmpty()
