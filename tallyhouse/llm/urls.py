"""URL filtering with allow and block rules, falling back to boosted trees on lexical features when no rule matches.

Everything uses the DataFrame API. Rule lists and suffix statistics are joined as regular tables, so they can be large.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees, train_trees
from tallyhouse.llm.expressions import let, coalesce_empty, unwrap_row, wrap_row
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Statistics are computed for two suffix types: the host's last label and the path's file extension.
_SUFFIX_EXPRESSIONS = {
    "host_suffix": "substring_index(substring_index(host, '.', -1), ':', 1)",
    "file_suffix": r"lower(regexp_extract(path, r'\.([A-Za-z0-9]{1,8})\z', 1))",
}
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "parameters": "regexp_count(query, '[^&]+')",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    "entropy",
    "host_entropy",
    *[
        f"{suffix}_{metric}"
        for suffix in _SUFFIX_EXPRESSIONS
        for metric in ("share", "block_rate")
    ],
)
# Pseudo-count of URLs used to smooth each suffix's block rate toward the global rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """URL classifier: boosted ``trees``, statistics per suffix type and a default ``block_rate`` for unseen suffixes."""

    trees: BoostedTrees
    suffix_statistics: dict[str, DataFrame]
    block_rate: float


def _parsed(pages: DataFrame) -> DataFrame:
    url = coalesce_empty("url")
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return wrap_row(pages, url=url, host=_lower_ascii(host), path=path, query=query)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule``, and that rule's ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain by
    path prefix. Block rules win ties on length, and rules containing a null are skipped. A URL that is null or
    has no ``://`` gets an empty host and path. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").isNotNull()
        & F.col("path").isNotNull()
    )
    domain = _lower_ascii(F.col("host"))
    rule_name = F.concat(domain, "path")
    entry = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    rules = rules.select(domain.alias("domain"), entry.alias("entry"))
    max_labels = (
        rules.agg(F.max(F.regexp_count("domain", F.lit(r"\.")) + 1)).first()[0] or 1
    )

    # Resolve rules once per distinct host, so even a heavily skewed host contributes only one row here.
    parsed = _parsed(pages)
    parents = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    domains = (
        parsed.select("host")
        .distinct()
        .selectExpr("host", f"explode({parents}) AS domain")
    )
    by_host = (
        lookup(domains, rules, ["domain"], "inner")
        .groupBy("host")
        .agg(F.collect_set("entry").alias("entries"))
    )
    best_rule = F.array_max(
        F.filter("entries", lambda rule: F.col("path").startswith(rule["path"]))
    )
    matched = salted_lookup(parsed, materialize(by_host), ["host"]).withColumn(
        "best", best_rule
    )
    output_cols = {
        "host": "host",
        "path": "path",
        "rule": "best.name",
        "verdict": "best.verdict",
    }
    return unwrap_row(
        matched, **{name: F.col(source) for name, source in output_cols.items()}
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a text in bits, or 0 if it is empty."""

    def compute_entropy(sorted_chars: Column) -> Column:
        size = F.size(sorted_chars)
        ends = F.sequence(F.lit(1), size)
        run_ends = F.filter(
            ends,
            lambda end: ~F.get(sorted_chars, end - 1).eqNullSafe(
                F.get(sorted_chars, end)
            ),
        )

        def add_run(acc: Column, end: Column) -> Column:
            frequency = (end - acc["end"]) / size
            return F.struct(
                end.alias("end"),
                (acc["bits"] - frequency * F.log2(frequency)).alias("bits"),
            )

        return F.aggregate(
            run_ends, F.struct(F.lit(0).alias("end"), F.lit(0.0).alias("bits")), add_run
        )["bits"]

    return F.when(text == "", 0.0).otherwise(
        let(F.sort_array(F.split(text, "")), compute_entropy)
    )


def _with_features(
    parsed: DataFrame, suffix_statistics: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    features = {name: F.expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    features |= {
        "entropy": entropy(F.col("url")),
        "host_entropy": entropy(F.col("host")),
    }
    for suffix, statistics in suffix_statistics.items():
        parsed = salted_lookup(
            parsed.withColumn(suffix, F.expr(_SUFFIX_EXPRESSIONS[suffix])),
            statistics,
            [suffix],
        )
        for name, default in (
            (f"{suffix}_share", 0.0),
            (f"{suffix}_block_rate", block_rate),
        ):
            features[name] = F.coalesce(name, F.lit(default))
    return parsed.withColumns(features)


def label_by_host_words(pages: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Generate weak training labels: a ``url``'s ``verdict`` is ``block`` if a word in its host is in ``keywords``.

    The keywords are not features, so trees trained on these labels generalize to similar hosts that contain none.
    """
    host_words = F.regexp_extract_all("host", F.lit("[a-z]+"), 0)
    verdict = F.when(
        F.arrays_overlap(host_words, F.lit(sorted(keywords))), BLOCK
    ).otherwise(ALLOW)
    return (
        _parsed(pages.select("url"))
        .filter("host <> ''")
        .select("url", verdict.alias("verdict"))
    )


def train_url_model(train_df: DataFrame, **tree_options: float) -> UrlModel:
    """Train on every ``url`` whose ``verdict`` is ``allow`` or ``block``. Options are passed to ``train_trees``."""
    parsed = _parsed(
        train_df.select("url", "verdict").filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    parsed = materialize(
        parsed.withColumn("blocked", F.col("row.verdict") == BLOCK).drop("row")
    )
    total, blocked = parsed.agg(F.count("*"), F.count_if("blocked")).first()
    block_rate = (blocked + 1) / (total + 2)

    def compute_statistics(suffix: str) -> DataFrame:
        smoothed = (F.count_if("blocked") + _PRIOR_URLS * block_rate) / (
            F.count("*") + _PRIOR_URLS
        )
        by_suffix = parsed.groupBy(F.expr(_SUFFIX_EXPRESSIONS[suffix]).alias(suffix))
        return by_suffix.agg(
            (F.count("*") / total).alias(f"{suffix}_share"),
            smoothed.alias(f"{suffix}_block_rate"),
        )

    statistics = {
        suffix: materialize(compute_statistics(suffix))
        for suffix in _SUFFIX_EXPRESSIONS
    }
    trees = train_trees(
        _with_features(parsed, statistics, block_rate),
        FEATURES,
        "blocked",
        **tree_options,
    )
    return UrlModel(trees, statistics, block_rate)


def filter_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``match_rules`` columns and a ``block_probability``, which sets the ``verdict`` if no rule matches.

    An unmatched URL is blocked if its probability exceeds ``threshold``, so a model trained without labels blocks
    nothing. Every row is scored, including nulls and duplicates. Input columns are preserved unless an output
    column overwrites them. Empty input returns an empty result.
    """
    scored = _with_features(
        _parsed(match_rules(pages, rules)), model.suffix_statistics, model.block_rate
    )
    scored = scored.withColumn("probability", model.trees.probability())
    predicted = F.when(F.col("probability") > threshold, BLOCK).otherwise(ALLOW)
    return unwrap_row(
        scored,
        verdict=F.coalesce("row.verdict", predicted),
        block_probability=F.col("probability"),
    )
