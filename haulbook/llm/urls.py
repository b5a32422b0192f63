"""Filter URLs using manual rules and association rules mined from labelled URLs with FP-growth."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from haulbook.operators.skew import join_lookup
from haulbook.sources.scratch import materialize

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Sentinel item for the label in a basket. It cannot collide with a token, since all tokens contain a colon.
_BLOCKED = "blocked"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct runs of letters or of digits, prefixed by component, e.g. ``host:casino``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
    basket_tokens: int = 8,
) -> DataFrame:
    """Mine the minimal token sets that predict ``blocked`` from rows of ``url`` and ``blocked``.

    A rule must match at least ``min_count`` blocked rows. These must make up at least ``min_support`` of all rows and
    at least ``min_confidence`` of the rows it matches. Every qualifying rule with no qualifying proper subset is
    returned, with columns ``tokens``, ``support`` and ``confidence``.

    A URL with n frequent tokens has 2**n frequent subsets. To limit the search, tokens that are rules on their own
    are excluded, and tokens that always co-occur are merged into one item. FP-growth mines the rest, unless a URL
    still has more than ``basket_tokens`` items, in which case a level-wise search is used. Both give the same result.

    Rows with a null label are ignored, null URLs have no tokens, duplicate rows are each counted, and empty input
    gives no rules.
    """
    df = materialize(
        labelled_urls.where(col("blocked").isNotNull()).select("url", "blocked"),
        "labelled-urls",
    )
    total = max(df.count(), 1)
    min_blocked = max(min_count, math.ceil(min_support * total))
    url_counts = df.groupBy("url").agg(
        count("*").alias("fits"), count_if("blocked").alias("hits")
    )
    postings = url_counts.withColumn("token", explode(url_tokens(col("url"))))
    groups = materialize(_token_groups(postings, min_blocked), "token-groups")
    confidence = col("hits") / col("fits")
    is_confident = confidence >= min_confidence

    candidates = groups.where(~is_confident)
    baskets = materialize(_build_baskets(postings, candidates), "baskets")
    if baskets.where(size("items") > basket_tokens).isEmpty():
        multi_item = _mine_with_fp_growth(
            df, baskets, min((min_blocked - 0.5) / total, 1), min_blocked, is_confident
        )
    else:
        multi_item = _mine_levelwise(baskets, candidates, min_blocked, is_confident)
    single_item = groups.where(is_confident).select(
        array("token").alias("tokens"), "fits", "hits"
    )
    rules = _expand_token_groups(
        materialize(single_item.unionByName(multi_item), "group-rules"), groups
    )
    return rules.select(
        "tokens", (col("hits") / total).alias("support"), confidence.alias("confidence")
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose ``tokens`` all appear in its ``url``.

    An inverted index keys each rule by its least frequent token across all rules. A URL is therefore compared only
    with rules indexed under its own tokens, and with each at most once.
    """
    postings = materialize(rules, "url-rules").withColumn("token", explode("tokens"))
    index = (
        join_lookup(
            postings,
            postings.groupBy("token").agg(count("*").alias("sharers")),
            "token",
        )
        .groupBy(*rules.columns)
        .agg(F.min(struct("sharers", "token")).token.alias("token"))
    )
    probes = urls.withColumn("url_tokens", url_tokens(col("url"))).withColumn(
        "token", explode_outer("url_tokens")
    )
    candidates = join_lookup(probes, index, "token")
    return candidates.where(size(array_except("tokens", "url_tokens")) == 0).drop(
        "token", "url_tokens"
    )


def classify_urls(
    pages: DataFrame, manual_rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns in ``pages``.

    The longest matching manual rule takes precedence. If none matches, a page is blocked when a mined rule matches
    and allowed otherwise. ``mined_rule`` is the match with the highest confidence, with ties broken by highest support
    and then reverse alphabetical order. A URL that is null or lacks ``://`` has an empty host and path and is allowed.
    URLs are never truncated. Duplicate rows are preserved, and empty input gives empty output.
    """
    best_matches = (
        matching_rules(pages.select("url").distinct(), mined_rules)
        .groupBy("url")
        .agg(
            array_join(
                F.max(struct("confidence", "support", "tokens")).tokens, " "
            ).alias("mined_rule")
        )
    )
    manual_rule = match_manual_rule(col("url"), manual_rules)
    mined_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    return join_lookup(
        pages.drop("mined_rule"), best_matches, "url", "left"
    ).withColumns(
        {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "rule": manual_rule["name"],
            "verdict": coalesce(manual_rule["verdict"], mined_verdict),
        }
    )


def match_manual_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    host = concat(lit("."), url_host(url))
    path = url_path(url)
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _count_aggregates() -> list[Column]:
    """Return sum expressions for matching rows (``fits``) and matching blocked rows (``hits``)."""
    return [F.sum(name).alias(name) for name in ("fits", "hits")]


def _token_groups(postings: DataFrame, min_blocked: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same URLs into ``members``, keyed by the minimum ``token``.

    URL sets are compared by their counts and two 64-bit hashes.
    """
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "url")) for seed in (1, 2)))
    return (
        postings.groupBy("token")
        .agg(*_count_aggregates(), fingerprint.alias("urls"))
        .where(col("hits") >= min_blocked)
        .groupBy("urls", "fits", "hits")
        .agg(F.min("token").alias("token"), collect_list("token").alias("members"))
        .drop("urls")
    )


def _build_baskets(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one basket per URL, with the sorted keys of its token ``groups`` as ``items``."""
    matched = join_lookup(postings, groups.select("token"), "token")
    return matched.groupBy("url", "fits", "hits").agg(
        sort_array(collect_list("token")).alias("items")
    )


def _mine_with_fp_growth(
    df: DataFrame,
    baskets: DataFrame,
    min_support: float,
    min_blocked: int,
    is_confident: Column,
) -> DataFrame:
    """Mine frequent itemsets with FP-growth and return the minimal ones that meet the confidence threshold."""
    items = when(col("blocked"), array_append("items", _BLOCKED)).otherwise(
        col("items")
    )
    transactions = join_lookup(df, baskets.select("url", "items"), "url").select(
        items.alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(
        materialize(transactions, "labelled-baskets")
    )
    itemsets = materialize(
        model.freqItemsets.select(array_sort("items").alias("tokens"), "freq"),
        "itemsets",
    )
    blocked = itemsets.where(
        array_contains("tokens", _BLOCKED) & (col("freq") >= min_blocked)
    ).select(
        array_remove("tokens", _BLOCKED).alias("tokens"), col("freq").alias("hits")
    )
    return _drop_redundant_rules(
        blocked.join(itemsets.withColumnRenamed("freq", "fits"), "tokens").where(
            is_confident
        )
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's, since they block no additional URLs."""
    subsets = aggregate(
        "tokens",
        array(array()).cast("array<array<string>>"),
        lambda acc, token: concat(
            acc, transform(acc, lambda subset: array_append(subset, token))
        ),
    )
    subsets_df = rules.select("tokens", explode(subsets).alias("shorter")).where(
        size("shorter") < size("tokens")
    )
    redundant = subsets_df.join(
        rules.select(col("tokens").alias("shorter")), "shorter", "left_semi"
    )
    return rules.join(redundant, "tokens", "left_anti")


def _mine_levelwise(
    baskets: DataFrame, groups: DataFrame, min_blocked: int, is_confident: Column
) -> DataFrame:
    """Mine the minimal itemsets that meet the confidence threshold with an Apriori-style level-wise search.

    Candidates are extended one token at a time until they become infrequent or meet the threshold. A candidate is also
    pruned if one of its tokens excludes no allowed rows, since any superset would have at least the same confidence
    without that token.
    """
    false_positives = col("fits") - col("hits")
    candidates = groups.select(array("token").alias("tokens"), "fits", "hits")
    # Projected baskets: each row lists the tokens in a basket that extend one prefix (``stem``) to a candidate itemset.
    projected = baskets.groupBy("items").agg(*_count_aggregates())
    projected = projected.withColumns(
        {"basket": monotonically_increasing_id(), "stem": F.slice("items", 1, 0)}
    )
    rules_by_level = []
    while True:
        extensions = (
            materialize(projected.where(size("items") > 1), "branches")
            .withColumn("first", explode("items"))
            .withColumn(
                "last", explode(F.filter("items", lambda item: item > col("first")))
            )
            .withColumn("stem", array_append("stem", col("first")))
            .withColumn("tokens", array_append("stem", col("last")))
        )
        frequent = (
            extensions.groupBy("tokens")
            .agg(*_count_aggregates())
            .where(col("hits") >= min_blocked)
        )
        parent_tokens = explode(
            transform("tokens", lambda token: array_remove("tokens", token))
        )
        parents = candidates.select(
            col("tokens").alias("shorter"), false_positives.alias("misses_before")
        )
        itemsets = (
            join_lookup(
                frequent.withColumn("shorter", parent_tokens), parents, "shorter"
            )
            .where(false_positives < col("misses_before"))
            .groupBy("tokens", "fits", "hits")
            .count()
        )
        itemsets = materialize(
            itemsets.where(col("count") == size("tokens")).drop("count"), "combinations"
        )
        rules_by_level.append(itemsets.where(is_confident))
        candidates = itemsets.where(~is_confident)
        if candidates.isEmpty():
            return reduce(DataFrame.union, rules_by_level)
        projected = join_lookup(
            extensions, candidates.select("tokens"), "tokens"
        ).groupBy("basket", "stem", "fits", "hits")
        projected = projected.agg(collect_list("last").alias("items"))


def _expand_token_groups(rules: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand each rule over group keys into the Cartesian product of those groups' member tokens."""
    joined = join_lookup(
        rules.withColumn("token", explode("tokens")),
        groups.select("token", "members"),
        "token",
    )
    expanded = joined.groupBy("tokens", "fits", "hits").agg(
        collect_list("members").alias("choices")
    )
    token_columns = [
        f"token_{i}" for i in range(rules.agg(F.max(size("tokens"))).first()[0] or 1)
    ]
    for i, name in enumerate(token_columns):
        expanded = expanded.withColumn(name, explode_outer(get("choices", i)))
    return expanded.select(
        sort_array(array_compact(array(*token_columns))).alias("tokens"), "fits", "hits"
    )
