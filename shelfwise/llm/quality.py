"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Each rule computes a ratio, such as symbols to characters, and rejects documents above a cutoff.
Candidate cutoffs are fitted on a third of the labelled documents. The rest form a holdout set, used
to select for each stratum (a language, for example) the strictest multiple of those cutoffs that
exact binomial bounds can certify.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from shelfwise.llm.arrays import dense_ids
from shelfwise.llm.documents import fold, text_column, row_struct
from shelfwise.llm.risk_control import binomial_upper_bound, find_last_certified
from shelfwise.llm.tasks import (
    Columns,
    map_batches,
    checkpoint_to_parquet,
    make_text_udf,
)
from shelfwise.llm.text import NON_SPACE, TextBatch, Words
from shelfwise.operators.joins import lookup_join
from shelfwise.runtime.session import fits_broadcast

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Byte values counted for each character class. A code point is counted by its leading byte.
CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# The (numerator, denominator) columns of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Multipliers to test on the candidate cutoffs, most lenient first.
SLACK_FACTORS = (8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.1, 1.0)
# Class weight of good documents relative to bad ones when fitting cutoffs.
GOOD_WEIGHT = 5
_STEPS = 1000
_STRATA_SCHEMA = (
    "stratum string, slack double, n_good long, n_rejected long, risk_bound double"
)


@dataclass(frozen=True)
class RiskGuarantee:
    """Bound every stratum's false rejection rate by ``risk``, with probability ``confidence``.

    The bound covers only the fitted rules, so it applies to good documents that pass both base
    rules. Strata are the values of the ``stratify_by`` column, with null treated as an empty string.
    """

    risk: float = 0.05
    confidence: float = 0.95
    stratify_by: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the risk must lie between 0 and 1, the confidence between 0.5 and 1"
            )


@dataclass(frozen=True)
class QualityRules:
    """Fitted rule cutoffs and per-stratum slack factors.

    A document fails a rule if its ratio exceeds the cutoff times its stratum's ``slack``.
    ``strata`` also holds the holdout counts ``n_good`` and ``n_rejected`` and the resulting
    ``risk_bound``. A stratum with too few labels to certify has null slack, so only the base rules
    apply to it.
    """

    cutoffs: dict[str, float]
    strata: DataFrame


def assess_quality(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept`` for each document.

    The base rules reject texts with fewer than 50 words (including null and empty texts) and texts
    with more than half their words in repeated trigrams. ``labels`` has ``doc_id`` and ``quality``
    columns, where 1 is good and 0 is bad. Null labels are ignored, and a document with conflicting
    labels is treated as good.
    """
    counts = checkpoint_to_parquet(compute_text_counts(docs, guarantee.stratify_by))
    return _apply_quality_rules(
        counts, fit_quality_rules(counts, labels, guarantee)
    ).drop("stratum")


def remove_low_quality(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``.

    Counts are recomputed to avoid shuffling the text. If the labels are small enough to broadcast,
    the first pass computes counts for labelled documents only.
    """
    labelled_ids = labels.select("doc_id")
    fit_docs = (
        docs.join(labelled_ids, "doc_id", "left_semi")
        if fits_broadcast(labelled_ids)
        else docs
    )
    rules = fit_quality_rules(
        compute_text_counts(fit_docs, guarantee.stratify_by), labels, guarantee
    )
    counts = compute_text_counts(docs, guarantee.stratify_by, row_struct())
    return _apply_quality_rules(counts, rules).filter("kept").select("row.*")


def compute_text_counts(
    docs: DataFrame, stratify_by: str, *passthrough_cols: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``stratum`` and ``COUNT_COLUMNS`` over its full text."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col(stratify_by).cast("string"), lit("")).alias("stratum"),
        make_text_udf(docs.sparkSession, _compute_batch_counts, schema)(
            text_column()
        ).alias("counts"),
        *passthrough_cols,
    )
    return counts.select("*", "counts.*").drop("counts")


def fit_quality_rules(
    counts: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> QualityRules:
    """Fit cutoffs and certify them per stratum, using all labelled ``compute_text_counts`` rows.

    A Bonferroni correction across strata and fixed-sequence testing of the slack factors within
    each stratum make the guarantee hold for all strata simultaneously.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))
    labelled = checkpoint_to_parquet(
        counts.filter(~_fails_base_rules()).join(doc_labels.dropna(), "doc_id")
    )
    cutoffs = _propose_cutoffs(labelled.filter(fold(3) == 0))

    rejection_counts = (
        count_if(size(_failed_rules(cutoffs, lit(slack))) > 0)
        for slack in SLACK_FACTORS
    )
    holdout_stats = (
        labelled.filter((fold(3) != 0) & col("is_good"))
        .groupBy("stratum")
        .agg(count("*").alias("n_good"), array(*rejection_counts).alias("rejected"))
    )
    delta = (1 - guarantee.confidence) / max(holdout_stats.count(), 1)
    certify = partial(_certify_strata, risk=guarantee.risk, delta=delta)
    return QualityRules(
        cutoffs,
        checkpoint_to_parquet(map_batches(holdout_stats, certify, _STRATA_SCHEMA)),
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the cutoff that best separates bad documents from good ones for each rule.

    Ties resolve to the median cutoff. Rules with no positive gain are omitted.
    """
    bins = array(*(ceil(_rule_ratio(rule) * _STEPS) for rule in RULES))
    weight = when(col("is_good"), -GOOD_WEIGHT).otherwise(1)
    histogram = (
        labelled.select(posexplode(bins).alias("rule", "step"), "is_good")
        .groupBy("rule", "step")
        .agg(F.sum(weight))
    )
    weights = np.zeros((len(RULES), _STEPS + 1), np.int64)
    for rule, bin_idx, total in histogram.collect():
        weights[rule, bin_idx] = total

    cutoffs = {}
    for rule, bin_weights in zip(RULES, weights):
        gain = bin_weights.sum() - np.cumsum(bin_weights)
        if gain.max() > 0:
            best_bins = np.flatnonzero(gain == gain.max())
            cutoffs[rule] = int(best_bins[len(best_bins) // 2]) / _STEPS
    return cutoffs


def _certify_strata(
    batches: Iterator[pa.RecordBatch], risk: float, delta: float
) -> Iterator[Columns]:
    def certify_stratum(n_good: int, rejected: list[int]) -> tuple:
        best_idx = find_last_certified(rejected, n_good, risk, delta)
        if best_idx is None:
            return None, 0, 0.0
        return (
            SLACK_FACTORS[best_idx],
            rejected[best_idx],
            binomial_upper_bound(rejected[best_idx], n_good, delta),
        )

    for batch in batches:
        stats = batch.to_pydict()
        slacks, n_rejected, bounds = zip(
            *map(certify_stratum, stats["n_good"], stats["rejected"])
        )
        yield {**stats, "slack": slacks, "n_rejected": n_rejected, "risk_bound": bounds}


def _apply_quality_rules(counts: DataFrame, rules: QualityRules) -> DataFrame:
    slack_by_stratum = rules.strata.select("stratum", "slack")
    return (
        lookup_join(counts, slack_by_stratum, "stratum", "left", spread_by="doc_id")
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("failed_rules", _failed_rules(rules.cutoffs, col("slack")))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("slack")
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _failed_rules(cutoffs: dict[str, float], slack: Column) -> Column:
    failures = (
        when(_rule_ratio(rule) > slack * cutoff, rule)
        for rule, cutoff in cutoffs.items()
    )
    return array_compact(array(*failures).cast("array<string>"))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _compute_batch_counts(batch: TextBatch) -> Columns:
    words = batch.words(NON_SPACE)
    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in batch.texts
        ]
    )
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in batch.texts
    ]
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1)
            for name, byte_values in CHARACTER_CLASSES.items()
        },
        "n_lines": list(map(len, lines_by_doc)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.numbered()[0]
    starts = words.gram_starts(REPEAT_WINDOW)
    ngram_ids = dense_ids(
        *(word_ids[starts + i] for i in range(REPEAT_WINDOW)), words.owners[starts]
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.batch))
