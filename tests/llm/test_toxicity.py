"""Test the CRF against exhaustive enumeration, and toxicity scores against held-out labels."""

import math
import random
from itertools import product

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.crf import UNKNOWN, fit_tagger, forward_backward
from shelfwise.llm.toxicity import (
    SampleBounds,
    fit_toxicity_model,
    labelled_sample,
    score_toxicity,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows

# Made-up words that stand in for insults.
INSULTS = ("blugg", "wuzzle", "quopf")


def test_marginals_match_exhaustive_enumeration():
    lengths = [0, 1, 9, 0, 12, 11, 2]
    transition_weight = 1.3
    offsets = np.append(0, np.cumsum(lengths))
    scores = np.random.default_rng(0).normal(0, 3, offsets[-1])
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for chain_scores in filter(len, np.split(scores, offsets)):
        tag_sequences = np.array(list(product([0, 1], repeat=len(chain_scores))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ chain_scores + transition_weight * pair_counts)
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
        log_partition += math.log(weights.sum())
    actual = forward_backward(scores, offsets, transition_weight)
    assert actual.marginals == pytest.approx(marginals)
    assert (actual.neighbours, actual.log_partition) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.repeat([900.0, -900.0], 100_000)
    marginals = forward_backward(scores, np.array([0, len(scores)]), 5.0).marginals
    assert np.array_equal(marginals.round(9), scores > 0)


def test_ambiguous_token_is_tagged_from_context():
    clean, toxic, ambiguous = 0, 1, 2
    features = np.array(
        [[clean, toxic, ambiguous, clean, ambiguous, clean, toxic, clean] * 40]
    )
    tags = np.array([0, 1, 1, 0, 0, 0, UNKNOWN, 0] * 40)
    tagger = fit_tagger(features, tags, np.arange(0, 321, 8))
    probs = tagger.marginals(
        np.array([[toxic, ambiguous, toxic, ambiguous]]), np.array([0, 2, 3, 4])
    )
    assert probs[1] > 0.9 and probs[3] < 0.1


def test_model_trained_on_document_labels_predicts_scores_and_spans(spark):
    rng = random.Random(7)

    def make_text(is_toxic):
        return " ".join(
            random_text(rng, 30) + f" {rng.choice(INSULTS)}" * is_toxic
            for _ in range(2)
        )

    train_df = documents(
        spark, [(n, make_text(n % 5 == 0)) for n in range(400)] + edge_case_rows(500)
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    label_rows += [(0, 0), (1, None), (None, 1), *((n, 0) for n in range(498, 510))]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity_model(train_df, labels_df, SampleBounds(70, 20_000, 6000))

    long_text = f"{random_text(rng, 50_000)} {'wuzzle ' * 30}"
    rows = [
        (1, "Ça—“Blugg”, wuzzle! et 🙂 quopf"),
        (2, long_text),
        (3, make_text(0)),
        *edge_case_rows(10),
    ]
    first, second, *clean = score_toxicity(documents(spark, rows), model).collect()
    toxic_phrases = [rows[0][1][span.start : span.end] for span in first.spans]
    assert toxic_phrases == ["Blugg”, wuzzle", "quopf"]
    assert second.spans[-1].end == len(long_text) - 1
    assert min(first.score, second.score) > 0.7
    assert len(clean) == len(rows) - 2 and all(
        0 < r.score < 0.1 and not r.spans for r in clean
    )


def test_annotated_spans_provide_word_level_labels(spark):
    rows = [(n, f"é {random_text(random.Random(n), 20, 30)} blugg") for n in range(8)]
    label_rows = [(n, 1, [(len(text) - 5, len(text))]) for n, text in rows]
    schema = "doc_id long, toxic int, spans array<struct<start: long, end: long>>"
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, spark.createDataFrame(label_rows, schema))
    )
    assert [
        (r.doc_id, 1, [span[:2] for span in r.spans]) for r in scored_df.collect()
    ] == label_rows


def test_sample_respects_bounds_with_duplicate_doc_ids(spark):
    docs_df = documents(spark, [(n % 2, f"text {n}") for n in range(400)])
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs_df, labels_df, SampleBounds(documents=5))
    assert sorted(sample["is_toxic"].to_pylist()) == [False] * 10 + [True] * 5


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(empty_df, model).isEmpty()
    scored_df = score_toxicity(documents(spark, edge_case_rows(5)), model)
    assert all(row.score < 0.1 for row in scored_df.collect())


def test_toxicity_query_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.85
