"""Test counts against plain Python, and the risk bound against known and simulated error rates."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfwise.llm import queries
from shelfwise.llm.quality import (
    assess_quality,
    fit_quality_rules,
    remove_low_quality,
    compute_text_counts,
)
from shelfwise.llm.risk_control import binomial_upper_bound, find_last_certified
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.support import assert_same_rows, collect_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def label_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize(
    ("errors", "trials"), [(0, 1), (0, 59), (3, 100), (40, 41), (120, 900)]
)
def test_tail_probability_at_upper_bound_equals_delta(errors, trials):
    p = binomial_upper_bound(errors, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(errors + 1)
    )
    assert tail == pytest.approx(0.05)


def test_fixed_sequence_testing_stops_at_first_failure():
    assert find_last_certified([0, 0, 9, 0], 100, 0.05, 0.05) == 1
    assert find_last_certified([0], 58, 0.05, 0.05) is None
    assert find_last_certified([0], 59, 0.05, 0.05) == 0


def test_false_certification_rate_is_at_most_delta():
    error_rates = np.array([0.01, 0.03, 0.051, 0.052, 0.055, 0.06])
    rng = np.random.default_rng(0)
    holdout_errors = (
        (rng.random((300, 1)) < error_rates).sum(axis=0) for _ in range(400)
    )
    selected = [
        find_last_certified(errors, 300, 0.05, 0.05) or 0 for errors in holdout_errors
    ]
    assert 0 < np.mean(error_rates[selected] > 0.05) <= 0.05


def test_counts_and_base_rules_at_boundary_values(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        "a b c d e " * 6 + make_distinct_words(30),
        "a " * 31 + make_distinct_words(30),
    ]
    texts += [
        "x\n \nx\n \nx \n\n\nx",
        "#*$%&|<>!?",
        random_text(random.Random(5), 60_000, vocabulary=60),
    ]
    rows = [*enumerate(texts), *edge_case_rows(100)]
    actual = assess_quality(documents(spark, rows), label_table(spark, []))
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(collect_tuples(actual.select("doc_id", *BASE_COLUMNS)), expected)
    assert_same_rows(
        collect_tuples(actual.filter("kept").select("doc_id")), [(1,), (2,)]
    )


def test_each_stratum_gets_strictest_threshold_supported_by_labels(spark):
    """High-quality code exceeds the proposed symbol threshold, and Latin has few labels."""
    rng = random.Random(6)
    doc_specs = [(None, 0, 1)] * 600 + [(None, 20, 0)] * 900 + [("code", 11, 1)] * 150
    doc_specs += [("code", 200, 0)] * 6 + [("la", 0, 1)] * 12 + [("la", 200, 0)] * 3
    rows = [
        (n, random_text(rng, 60) + "#" * n_symbols)
        for n, (_, n_symbols, _) in enumerate(doc_specs)
    ]
    languages = lit([spec[0] for spec in doc_specs])[col("doc_id").cast("int")]
    docs = documents(spark, rows).withColumn("lang", languages)
    code_train_ids = {n for n in range(1500, 1650) if zlib.crc32(b"%d" % n) % 3 == 0}
    label_rows = [
        (n, spec[2]) for n, spec in enumerate(doc_specs) if n not in code_train_ids
    ]
    labels = label_table(spark, [*label_rows, (0, 0), (1, None), (None, 1), (10**6, 0)])

    strata = fit_quality_rules(
        compute_text_counts(docs, "lang"), labels
    ).strata.collect()
    slacks = {row.stratum: row.slack for row in strata}
    assert slacks[""] == 1 and slacks["code"] > 1 and slacks["la"] is None
    assert all(row.risk_bound <= 0.05 for row in strata)

    filtered_docs = remove_low_quality(docs, labels)
    assert filtered_docs.columns == docs.columns
    expected = [
        (n,)
        for n, (lang, _, is_good) in enumerate(doc_specs)
        if is_good or lang == "la"
    ]
    assert_same_rows(collect_tuples(filtered_docs.select("doc_id")), expected)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, []), label_table(spark, [(1, 1)])).isEmpty()


def test_query_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    for doc_id, text in sample_rows(folder, "documents", "doc_id", "text")[::20]:
        assert verdicts[doc_id][1:7] == brute_force.quality_counts(text)
    labelled = [
        (is_good, verdicts[n])
        for n, is_good in sample_rows(folder, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean(
            [row.kept for is_good, row in labelled if is_good and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for is_good, row in labelled if not is_good]) < 0.05
