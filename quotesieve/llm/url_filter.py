"""Allow or block pages by URL, using explicit rules first and a classifier trained on the rule matches as a fallback.

One character-level model is trained on the allowed URLs and another on the blocked URLs. Unmatched URLs are scored by
the per-byte log-likelihood ratio of blocked to allowed, calibrated to a probability on held-out labelled URLs.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.llm.calibration import calibrate
from quotesieve.llm.corpus import column
from quotesieve.llm.markov import MarkovClassifier
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.operators.joins import (
    filter_by_keys,
    bloom_join,
    lookup_join,
    lookup_join_by_frequency,
)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


type Rules = Sequence[UrlRule] | DataFrame


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict`` (null if unmatched).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. The path continues
    from there up to a ``?`` or ``#``. Both are empty if the URL has no ``://``. If several rules match, the longest
    takes precedence, and ties go to the blocking rule.

    A list of rules is inlined into the query plan, which suits a few dozen rules. Pass larger sets, such as a block
    list, as a DataFrame with the columns of :class:`UrlRule`. In that case a null path is treated as empty, rows with
    a null verdict or host are dropped, duplicates are allowed, extra columns are ignored, and an empty DataFrame
    matches nothing.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = urls.withColumns({"host": _lower_ascii(host), "path": path})
    return (
        _match_rules_by_join(parsed, rules)
        if isinstance(rules, DataFrame)
        else _match_rules_inline(parsed, rules)
    )


def _match_rules_inline(parsed: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    best_match = F.coalesce(
        *map(match_rule, by_precedence), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _match_rules_by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining on host suffixes, then on path prefixes of each length used by that domain's rules.

    URLs are never cross-joined with a domain's rules, so both inputs can be arbitrarily skewed towards one site.
    """
    with working_tables(parsed.sparkSession, "url-rules") as materialize:
        unique_rules = materialize(_deduplicate_rules(rules))
        prefix_lengths = unique_rules.groupBy("domain").agg(
            F.collect_set(F.length("start")).alias("lengths")
        )
        max_labels = (
            unique_rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
        )
        n_labels = F.explode(
            F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels)))
        ).alias("n_labels")
        domain = F.expr("substring_index(host, '.', -n_labels)")
        suffixes = parsed.select("host", "path", n_labels).withColumn("domain", domain)
        domain_matches = lookup_join(
            bloom_join(suffixes, unique_rules.select("domain")),
            prefix_lengths,
            ["domain"],
            "inner",
        )
        candidates = domain_matches.withColumn("n_chars", F.explode("lengths")).filter(
            "n_chars <= length(path)"
        )
        matches = lookup_join(
            candidates.withColumn("start", F.left("path", "n_chars")),
            unique_rules,
            ["domain", "start"],
            "inner",
        )
        best_matches = matches.groupBy("host", "path").agg(
            F.min("claim").alias("claim")
        )
        verdicts = materialize_table(
            best_matches.select("host", "path", "claim.rule", "claim.verdict"),
            "ruled-urls",
        )
    output_columns = dict.fromkeys([*parsed.columns, "rule", "verdict"])
    return lookup_join(
        parsed.drop("rule", "verdict"), verdicts, ["host", "path"]
    ).select(*map(column, output_columns))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one rule per ``domain`` and path prefix (``start``): the one with the smallest ``claim`` precedence key."""
    non_null_rules = rules.select(
        "verdict", "host", F.coalesce("path", F.lit("")).alias("start")
    ).dropna()
    if invalid_rule := non_null_rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(f"a rule must allow or block, not {invalid_rule.verdict!r}")
    name = F.concat("host", "start")
    precedence = F.struct(
        -F.length(name), F.col("verdict") != BLOCK, name.alias("rule"), "verdict"
    )
    return non_null_rules.groupBy(
        _lower_ascii(F.col("host")).alias("domain"), "start"
    ).agg(F.min(precedence).alias("claim"))


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def classify_urls(pages: DataFrame, rules: Rules, **options) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, score, p_block)`` for every ``(page_id, url)`` row.

    The verdict comes from the matching rule; see :func:`apply_rules`. If no rule matches, it is ``block`` when
    ``p_block`` exceeds ``threshold`` and ``allow`` otherwise. Other options are passed to :func:`block_probabilities`.

    Rows are classified by URL only, so null ids, duplicate ids and duplicate rows are all preserved. A null URL is
    treated as empty, and long URLs are not truncated. Extra columns are ignored, and empty input returns no rows.
    """
    classified = _judged(pages.select("page_id", "url"), rules, **options)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "p_block"
    )


def drop_blocked(pages: DataFrame, rules: Rules, **options) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows, with all their columns."""
    blocked = _judged(pages.select("url"), rules, **options).filter(
        F.col("verdict") == BLOCK
    )
    return filter_by_keys(pages, blocked.select("url"), "left_anti")


def _normalized_url() -> Column:
    return _lower_ascii(F.coalesce("url", F.lit("")))


def _url_join_key() -> Column:
    """Hash the normalized URL to a fixed-size, 16-byte join key."""
    return F.unhex(F.left(F.sha2(_normalized_url(), 256), F.lit(32)))


def _judged(
    urls: DataFrame, rules: Rules, threshold: float = 0.5, **options
) -> DataFrame:
    labelled = apply_rules(urls, rules)
    scored = lookup_join_by_frequency(
        labelled.withColumn("key", _url_join_key()),
        block_probabilities(labelled, **options),
        "key",
        "n_rows",
    )
    model_verdict = F.when(F.col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def block_probabilities(
    labelled: DataFrame, order: int = 4, min_count: int = 2, hold_out: int = 5
) -> DataFrame:
    """Train on the URLs with a ``verdict`` and return ``(key, score, p_block, n_rows)`` for each distinct ``url``.

    Full URLs are deduplicated after lower-casing A-Z, and a URL with both verdicts counts as blocked. One in
    ``hold_out`` URLs, selected by hash, is used to calibrate the scores instead of training the models (see
    :class:`MarkovClassifier`). If the holdout set lacks either verdict, calibration is impossible and ``p_block`` is
    null.
    """
    if hold_out < 2:
        raise ValueError(f"hold_out must be at least 2: {hold_out}")
    by_url = labelled.groupBy(
        _url_join_key().alias("key"), _normalized_url().alias("text")
    )
    is_rejected = F.bool_or(F.col("verdict") == BLOCK)
    is_holdout = F.crc32("key") % hold_out == 0
    with working_tables(labelled.sparkSession, "addresses") as materialize:
        distinct_urls = materialize(
            by_url.agg(is_rejected.alias("is_rejected"), F.count("*").alias("n_rows"))
        )
        classifier = MarkovClassifier.fit(
            distinct_urls.filter(~is_holdout), materialize, order, min_count
        )
        scored = materialize(
            classifier.log_ratios(distinct_urls, materialize).join(
                distinct_urls.drop("text"), "key"
            )
        )
        sigmoid = calibrate(scored.filter(is_holdout), F.col("is_rejected"))
        p_block = (
            sigmoid.probability(F.col("score"))
            if sigmoid
            else F.lit(None).cast("double")
        )
        return materialize_table(
            scored.select("key", "score", p_block.alias("p_block"), "n_rows"),
            "url-scores",
        )
