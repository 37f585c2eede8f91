"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

This follows "learn then test" (Angelopoulos et al., 2021). A *setting* assigns each rule one of its cutoffs or
disables it. For every stratum and setting, an exact binomial test on the documents labelled good checks whether the
false rejection rate is within the limit, with a Bonferroni correction across all strata and settings. The guarantee
therefore holds simultaneously for all passing settings, so the most useful one can be chosen freely. The rules and
their cutoffs are fixed in advance, so all labels serve as a holdout; they must be a random sample of their stratum.

Everything runs on the DataFrame API, with no subsampling of labels or documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import coalesce_empty, unwrap_row, wrap_row
from tallyhouse.llm.sparse import build_bitmap_filter
from tallyhouse.llm.text_signals import compute_text_signals
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents this short or this repetitive are rejected regardless of the labels.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Reject a document if ``score``, SQL over its signals, exceeds a cutoff. Cutoffs are ordered lenient to strict."""

    name: str
    score: str
    cutoffs: tuple[float, ...]

    def __post_init__(self):
        if not self.cutoffs or list(self.cutoffs) != sorted(self.cutoffs, reverse=True):
            raise ValueError(f"the rule {self.name} needs cutoffs in falling order")

    def cutoffs_passed(self) -> Column:
        """Count the cutoffs a document passes, starting from the most lenient."""
        checks = [
            f"int(coalesce(({self.score}) <= {cutoff}, true))"
            for cutoff in self.cutoffs
        ]
        return F.expr(" + ".join(checks))


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (1.0, 0.5, 0.25, 0.1, 0.05)
    ),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_words)", (0.1, 0.05, 0.02)
    ),
    QualityRule("repetition", "try_divide(n_repeat_words, n_words)", (0.4, 0.3, 0.2)),
    QualityRule("long_words", "try_divide(word_chars, n_words)", (15.0, 10.0, 8.0)),
    QualityRule("short_words", "try_divide(n_words, word_chars)", (0.5, 0.33, 0.25)),
)


@dataclass(frozen=True)
class RiskControl:
    """A limit on the combined false rejection rate of ``rules`` in every stratum, at the given ``confidence``.

    The rate is measured over the good documents that pass the base rules.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "expected some rules, a share between 0 and 1, and a confidence between 0.5 and 1"
            )

    @property
    def settings(self) -> int:
        return math.prod(len(rule.cutoffs) + 1 for rule in self.rules)

    def strictness(self, setting: Column) -> Column:
        """Decode a setting index into a 1-based cutoff index for each rule; 0 disables the rule."""
        levels = []
        for rule in self.rules:
            levels.append(setting % (len(rule.cutoffs) + 1))
            setting = (setting / (len(rule.cutoffs) + 1)).cast("int")
        return F.array(*levels)

    def rejects(self, strictness: Column, passed: Column) -> list[Column]:
        """Return whether each rule rejects a document, given the number of cutoffs ``passed`` per rule."""
        return [strictness[i] > passed[i] for i in range(len(self.rules))]


DEFAULT_CONTROL = RiskControl()


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    control: RiskControl = DEFAULT_CONTROL,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, ``failed_rules`` and stratum ``cutoffs``.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. Labels with nulls are skipped, and conflicting
    labels resolve to good. Duplicates of a labelled text count once, since they are not independent samples.

    A null or empty text has no words and fails the base rules. A score equal to the cutoff passes. Null is its own
    stratum, and only the base rules apply to strata without labels. Rows with null or duplicate ids are evaluated
    too. Other columns are ignored, and empty input gives empty output.
    """
    signals = materialize(_with_signals(docs, stratum).drop("row"))
    scored = _evaluate_cutoffs(signals, control)
    evaluated = _apply_quality_rules(
        scored, _select_cutoffs(scored, _aggregate_labels(labels), control), control
    )
    return evaluated.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "failed_rules", "cutoffs"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    control: RiskControl = DEFAULT_CONTROL,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns.

    The first pass scores the labelled documents to select the cutoffs. The second filters every row within its
    partition, so no text is shuffled however many rows are rejected, provided one row per stratum can be broadcast.
    """
    doc_labels = materialize(_aggregate_labels(labels))
    labelled = docs.filter(
        build_bitmap_filter(doc_labels.select(_cast_doc_id(docs)), ["doc_id"])
    )
    cutoffs = _select_cutoffs(
        _evaluate_cutoffs(_with_signals(labelled, stratum), control),
        doc_labels,
        control,
    )
    strata = docs.select(F.col(stratum).alias("stratum"))
    return unwrap_row(
        _apply_quality_rules(
            _evaluate_cutoffs(_with_signals(docs, stratum), control),
            cutoffs,
            control,
            strata,
        ).filter("kept")
    )


def _cast_doc_id(docs: DataFrame) -> Column:
    """Cast ``doc_id`` to its type in ``docs``, because equal int and bigint values hash differently."""
    return (
        F.col("doc_id")
        .try_cast(docs.select("doc_id").schema[0].dataType)
        .alias("doc_id")
    )


def _with_signals(docs: DataFrame, stratum: str) -> DataFrame:
    wrapped = wrap_row(
        docs,
        doc_id=F.col("doc_id"),
        stratum=F.col(stratum),
        text=coalesce_empty("text"),
    )
    signals = F.inline(F.array(compute_text_signals(F.col("text"))))
    return wrapped.withColumn("text_hash", F.xxhash64("text")).select(
        "row", "doc_id", "stratum", "text_hash", signals
    )


def _evaluate_cutoffs(signals: DataFrame, control: RiskControl) -> DataFrame:
    passed = F.array(*[rule.cutoffs_passed() for rule in control.rules])
    return signals.withColumns(
        {"base_failed": F.expr(BASE_FAILURE_CONDITION), "passed": passed}
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )


def _select_cutoffs(
    scored: DataFrame, doc_labels: DataFrame, control: RiskControl
) -> DataFrame:
    holdout = scored.filter("NOT base_failed").join(doc_labels, "doc_id")
    holdout = holdout.groupBy("stratum", "text_hash", "passed").agg(
        F.max("good").alias("good")
    )
    return materialize(
        calibrate(holdout, control).select("stratum", "strictness", "cutoffs")
    )


def _apply_quality_rules(
    scored: DataFrame,
    cutoffs: DataFrame,
    control: RiskControl,
    strata: DataFrame | None = None,
) -> DataFrame:
    rejections = control.rejects(F.col("strictness"), F.col("passed"))
    rule_names = [
        F.when(rejected, rule.name)
        for rejected, rule in zip(rejections, control.rules, strict=True)
    ]
    failed_rules = F.array_compact(F.array(*rule_names))
    evaluated = salted_lookup(scored, cutoffs, ["stratum"], sample=strata).withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def calibrate(holdout: DataFrame, control: RiskControl = DEFAULT_CONTROL) -> DataFrame:
    """Select ``strictness`` and ``cutoffs`` for each ``stratum`` from ``passed`` cutoff counts and ``good`` labels.

    Among the settings that pass the binomial test, pick the one that maximizes bad rejections minus good rejections,
    breaking ties by the most lenient. Strata with too few good labels to pass any test are ``pooled``, and the
    guarantee then holds for their union. If the union is also too small, they are omitted from the result.
    """
    counts = materialize(holdout.groupBy("stratum", "passed").agg(*_label_counts()))
    strata = counts.groupBy("stratum").agg(F.sum("good").alias("good"))
    alpha_per_test = (1 - control.confidence) / (
        max(1, strata.count()) * control.settings
    )
    is_pooled = F.col("good") < math.log(alpha_per_test) / math.log(
        1 - control.max_false_rejection
    )
    group = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("stratum")
    )
    groups = strata.select("stratum", group.alias("group"))

    trials = lookup(counts, groups, ["stratum"]).withColumn(
        "setting", F.explode(_up_to(F.lit(control.settings - 1)))
    )
    trials = trials.withColumn("strictness", control.strictness(F.col("setting")))
    rejected = reduce(
        Column.__or__, control.rejects(F.col("strictness"), F.col("passed"))
    ).cast("long")
    outcomes = trials.groupBy("group", "strictness").agg(
        F.sum("good").alias("good"),
        F.sum(F.col("good") * rejected).alias("good_rejected"),
        F.sum(F.col("bad") * rejected).alias("bad_rejected"),
    )
    outcome = F.struct(
        (F.col("good_rejected") - F.col("bad_rejected")).alias("loss"),
        F.aggregate("strictness", F.lit(0), lambda acc, level: acc + level).alias(
            "total_strictness"
        ),
        "strictness",
        "good_rejected",
        "bad_rejected",
    )
    grouped = outcomes.groupBy("group", "good").agg(
        F.collect_list(outcome).alias("outcomes")
    )
    allowed = F.array(
        allowed_failures(F.col("good"), control.max_false_rejection, alpha_per_test)
    )
    passing = F.filter(
        "outcomes", lambda outcome: outcome["good_rejected"] <= F.col("allowed")
    )
    best = grouped.withColumn("allowed", F.explode(allowed)).select(
        "group", "good", F.array_min(passing).alias("best")
    )

    strictness = F.col("best.strictness")
    cutoffs = [
        F.get(F.lit(list(rule.cutoffs)), strictness[i] - 1).alias(rule.name)
        for i, rule in enumerate(control.rules)
    ]
    return groups.join(best.filter("best IS NOT NULL"), "group").select(
        "stratum",
        "group.pooled",
        strictness,
        F.struct(*cutoffs).alias("cutoffs"),
        "good",
        "best.good_rejected",
        "best.bad_rejected",
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("good")).alias("good"),
        F.count_if(~F.col("good")).alias("bad"),
    ]


def _up_to(last: Column) -> Column:
    return F.sequence(F.lit(0), last)


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the maximum failures in ``trials`` that still establish a failure rate below ``rate``, or -1 if none.

    This is the largest count whose exact binomial CDF is at most ``alpha``, which must be below 0.5. Equivalently,
    the count's one-sided Clopper-Pearson bound is at most ``rate``. Terms are computed in log space.
    """

    def accumulate_cdf(acc: Column, failures: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_term"])
        log_term = acc["log_term"] + F.ln(
            (trials - failures) / (failures + 1) * (rate / (1 - rate))
        )
        allowed = F.when(tail <= alpha, failures).otherwise(acc["allowed"])
        return F.struct(
            log_term.alias("log_term"), tail.alias("tail"), allowed.alias("allowed")
        )

    initial_state = F.struct(
        (trials * math.log1p(-rate)).alias("log_term"),
        F.lit(0.0).alias("tail"),
        F.lit(-1).cast("long").alias("allowed"),
    )
    return F.aggregate(_up_to(F.floor(trials * rate)), initial_state, accumulate_cdf)[
        "allowed"
    ]
