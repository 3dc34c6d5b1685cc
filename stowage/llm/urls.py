"""URL classification using static rules and association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    forall,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from stowage.functions.columns import evaluate_once, not_null
from stowage.llm.frames import terms, sanitize_text, with_lookup
from stowage.operators.joins import skew_safe_join
from stowage.session import materialize, create_small_dataframe

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, anchor string"

#: Hostname keywords that correspond to common blocklist categories.
BANNED_WORDS = (
    "ads adult bet bets betting casino escort gambling malware phishing pills poker porn spam "
    "viagra warez xxx"
).split()

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return distinct host, path and query tokens, e.g. ``path:news``. Digit runs become 0."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = terms(
            regexp_replace(_extract_url_part(url, group_index), "[0-9]+", "0")
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def seed_labels(
    pages: DataFrame,
    static_rules: DataFrame,
    banned_words: Iterable[str] = BANNED_WORDS,
) -> DataFrame:
    """Generate training labels (``url``, ``verdict``) for use when there are no manual labels.

    A URL is labelled as blocked if a static rule blocks it or its host contains a banned word.
    """
    is_banned = _has_banned_host(banned_words)

    def build_label(static_match: Column) -> dict[str, Column]:
        is_blocked = is_banned | (static_match["verdict"] == BLOCK)
        return {"verdict": when(is_blocked, BLOCK).otherwise(ALLOW)}

    urls = pages.select("url")
    return with_lookup(
        urls, col("url"), apply_static_rules(urls, static_rules), "url", build_label
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.9,
    basket_size: int = 10,
) -> DataFrame:
    """Mine association rules that predict ``verdict`` from ``url`` tokens, using FP-growth.

    A rule must cover at least ``min_support`` of the URLs with its verdict and at least
    ``min_urls`` of them, and reach ``min_confidence``. It must also be minimal: it would not
    qualify with one token removed. Its ``anchor``, the inverted index key, is its rarest token.

    Since n tokens give 2^n itemsets, FP-growth only handles URLs with up to ``basket_size``
    frequent tokens. Longer baskets are mined level-wise, one token at a time. Support is always
    counted over all URLs, so the result does not depend on ``basket_size``.

    Labels are deduplicated. Rows with a null URL or a verdict other than ``allow`` or ``block``
    are ignored, and empty input produces no rules.
    """
    valid_labels = labelled_urls.filter(
        not_null("url") & col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialize(
        valid_labels.select("url", col("verdict").alias("label")).distinct()
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    num_examples = sum(label_counts.values())
    min_counts = {
        label: max(math.ceil(min_support * n), min_urls, 1)
        for label, n in label_counts.items()
    }

    def min_count_for(verdict_col: str) -> Column:
        return when(col(verdict_col) == BLOCK, min_counts.get(BLOCK, 1)).otherwise(
            min_counts.get(ALLOW, 1)
        )

    occurrences = examples.withColumn("token", explode(url_tokens(col("url"))))
    is_frequent = bool_or(col("urls") >= min_count_for("label"))
    frequent_tokens = materialize(
        occurrences.groupBy("token", "label")
        .agg(count("*").alias("urls"))
        .groupBy("token")
        .agg(F.sum("urls").alias("count"), is_frequent.alias("is_frequent"))
        .filter("is_frequent")
        .drop("is_frequent")
    )
    if frequent_tokens.isEmpty():
        return create_small_dataframe(
            labelled_urls.sparkSession, [], MINED_RULES_SCHEMA
        )
    baskets = materialize(
        skew_safe_join(
            occurrences, frequent_tokens, ["token"], "inner", {"left": occurrences}
        )
        .groupBy("url", "label")
        .agg(_collect_tokens_rarest_first().alias("held"))
        .drop("url")
    )
    is_long = size("held") > basket_size
    min_count = min_count_for("verdict")
    rule_counts = _mine_with_fp_growth(
        baskets, is_long, frequent_tokens, min(min_counts.values()), min_confidence
    )
    if not baskets.filter(is_long).isEmpty():
        distinct_baskets = materialize(baskets.groupBy("held", "label").count())
        long_baskets = distinct_baskets.filter(is_long)
        merged_counts = (
            rule_counts.unionByName(
                _count_support(rule_counts.select("tokens", "verdict"), long_baskets)
            )
            .groupBy("tokens", "verdict")
            .agg(*(F.sum(name).alias(name) for name in ("fitting", "agreeing")))
        )
        rule_counts = reduce(
            DataFrame.unionByName,
            _mine_long_baskets(long_baskets, distinct_baskets, min_count),
            merged_counts,
        )

    frequent_rules = rule_counts.filter(col("agreeing") >= min_count)
    rules = frequent_rules.distinct().select(
        sort_array("tokens").alias("tokens"),
        "verdict",
        (col("agreeing") / col("fitting")).alias("confidence"),
        (col("agreeing") / num_examples).alias("support"),
        col("tokens")[0].alias("anchor"),
    )
    return materialize(
        _prune_redundant_rules(
            materialize(rules.filter(col("confidence") >= min_confidence))
        )
    )


def apply_static_rules(pages: DataFrame, static_rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches a static rule.

    ``static_rules`` has the columns ``host``, ``path`` and ``verdict``; rows with a null are
    ignored. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties going to a blocking rule.
    """
    domains = pages.select(
        "url", explode(_domain_suffixes(url_host(col("url")))).alias("host")
    )
    rules = static_rules.filter(not_null("host", "path", "verdict")).select(
        _ascii_lower(col("host")).alias("host"), "path", "verdict"
    )
    rule = concat("host", "path")
    best_match = F.max(struct(length(rule), _blocks(), rule.alias("rule"), "verdict"))
    return (
        skew_safe_join(domains, rules, ["host"], "inner")
        .filter(url_path(col("url")).startswith(col("path")))
        .groupBy("url")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )


def apply_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return ``url`` and the best mined ``rule`` for each distinct URL with all of a rule's tokens.

    A URL is only compared with rules anchored at one of its tokens. Matches are ranked by
    confidence, then support, with ties going to a blocking rule.
    """
    return (
        _join_matching_rules(
            pages.select("url", url_tokens(col("url")).alias("held")), mined_rules
        )
        .groupBy("url")
        .agg(F.max(struct("confidence", "support", "verdict", "tokens")).alias("rule"))
    )


def classify_urls(
    pages: DataFrame,
    static_rules: DataFrame,
    mined_rules: DataFrame,
    banned_words: Iterable[str] = (),
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from static rules, then mined rules, else ``allow``.

    Unless a static rule matches, a host containing one of ``banned_words`` is blocked regardless
    of its frequency.

    Also adds ``host``, ``path``, the static ``rule``, and the best ``mined_rule`` with its
    ``confidence``, replacing existing columns of those names. All rows are preserved, including
    duplicates. A null URL has an empty host and path, matches no rule and is allowed.
    """
    mined_matches = apply_mined_rules(pages, mined_rules).withColumnRenamed(
        "rule", "mined"
    )
    matches = apply_static_rules(pages, static_rules).join(mined_matches, "url", "full")
    banned_verdict = when(_has_banned_host(banned_words), BLOCK)

    def build_columns(rule_match: Column) -> dict[str, Column]:
        fallback_verdict = coalesce(
            banned_verdict, rule_match["mined"]["verdict"], lit(ALLOW)
        )
        return {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "rule": rule_match["rule"],
            "verdict": coalesce(rule_match["verdict"], fallback_verdict),
            "mined_rule": array_join(rule_match["mined"]["tokens"], " "),
            "confidence": rule_match["mined"]["confidence"],
        }

    return with_lookup(pages, col("url"), matches, "url", build_columns)


def _mine_with_fp_growth(
    baskets: DataFrame,
    is_long: Column,
    frequent_tokens: DataFrame,
    min_count: int,
    min_confidence: float,
) -> DataFrame:
    """Mine rules from the short baskets, counting ``fitting`` and ``agreeing`` over those only."""
    label = array("label")
    items = when(is_long, label).otherwise(concat("held", label)).alias("items")
    num_baskets = baskets.count()
    # Subtract 0.5 so that the threshold is not rounded up past min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, minConfidence=min_confidence
    )
    support_count = col("support") * num_baskets
    rules = fp_growth.fit(baskets.select(items)).associationRules.select(
        "antecedent",
        col("consequent")[0].alias("verdict"),
        F.round(support_count / col("confidence")).cast("long").alias("fitting"),
        F.round(support_count).cast("long").alias("agreeing"),
    )
    return materialize(
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .withColumn("token", explode("antecedent"))
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
        .agg(_collect_tokens_rarest_first().alias("tokens"))
        .drop("antecedent")
    )


def _mine_long_baskets(
    long_baskets: DataFrame, baskets: DataFrame, min_count: Column
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of ``long_baskets`` by size, counted over all ``baskets``.

    A minimal rule never extends an itemset with 100% confidence or includes a token that does not
    reduce its matches. Pruning these avoids a combinatorial explosion when tokens always co-occur.
    """
    basket_tokens = col("held")
    match_count = col("fitting")
    support_count = col("agreeing")
    candidates = long_baskets.withColumn("token", explode(basket_tokens)).select(
        array("token").alias("tokens"),
        col("label").alias("verdict"),
        lit(0).alias("before"),
    )
    while True:
        candidate_counts = _count_support(materialize(candidates.distinct()), baskets)
        pruned_candidates = candidate_counts.filter(
            (support_count >= min_count) & (match_count != col("before"))
        )
        itemsets = materialize(pruned_candidates.drop("before"))
        if itemsets.isEmpty():
            return
        yield itemsets
        last_position = array_position(basket_tokens, element_at("tokens", -1)).cast(
            "int"
        )
        candidates = (
            _join_matching_rules(
                long_baskets, _with_anchor(itemsets.filter(support_count < match_count))
            )
            .filter(col("label") == col("verdict"))
            .withColumn(
                "token",
                explode(F.slice(basket_tokens, last_position + 1, size(basket_tokens))),
            )
            .withColumn("tokens", array_append("tokens", col("token")))
            .select("tokens", "verdict", match_count.alias("before"))
        )


def _count_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count each itemset's matching URLs (``fitting``) and those with its verdict (``agreeing``)."""
    support_count = when(col("label") == col("verdict"), col("count")).otherwise(0)
    return (
        _join_matching_rules(baskets, _with_anchor(itemsets))
        .groupBy(*itemsets.columns)
        .agg(F.sum("count").alias("fitting"), F.sum(support_count).alias("agreeing"))
    )


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join baskets to rules on ``anchor``, keeping rows where ``held`` contains all ``tokens``."""
    postings = baskets.withColumn("anchor", explode_outer("held"))
    candidates = skew_safe_join(postings, rules, ["anchor"], "inner")
    return candidates.filter(
        forall("tokens", lambda token: array_contains("held", token))
    )


def _with_anchor(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("anchor", col("tokens")[0])


def _collect_tokens_rarest_first() -> Column:
    return sort_array(collect_list(struct("count", "token")))["token"]


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that only add one token to another rule with the same verdict."""
    subsets = rules.withColumn("token", explode("tokens")).withColumn(
        "rest", array_remove("tokens", col("token"))
    )
    existing_rules = rules.select(col("tokens").alias("rest"), "verdict")
    redundant_rules = subsets.join(existing_rules, ["rest", "verdict"], "semi")
    return rules.join(redundant_rules, ["tokens", "verdict"], "anti")


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all of its parent domains."""

    def build_suffixes(labels: Column) -> Column:
        num_labels = size(labels)
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, num_labels), ".")
        )

    # A domain name has at most 127 labels, so no rule can specify more.
    return evaluate_once(split(substring_index(host, ".", -127), r"\."), build_suffixes)


def _has_banned_host(banned_words: Iterable[str]) -> Column:
    banned_tokens = lit([f"host:{word}" for word in banned_words]).cast("array<string>")
    return arrays_overlap(url_tokens(col("url")), banned_tokens)


def _blocks() -> Column:
    return col("verdict") == BLOCK


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
