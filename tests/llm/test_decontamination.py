"""Tests for benchmark matching against a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import benchmark as stored
from shelfwise.llm import queries
from shelfwise.llm.decontamination import find_benchmark_matches, remove_contaminated
from shelfwise.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.support import assert_same_rows, settings, collect_tuples


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.lists(st.sampled_from([0, 1, 2, 2**20]), max_size=120))
def test_suffixes_are_sorted(symbols):
    order = SuffixArray(np.array(symbols, np.int64)).order.tolist()
    assert order == sorted(range(len(symbols)), key=lambda start: symbols[start:])


@given(st.lists(st.sampled_from([0, 1, 2**19]), max_size=60), st.integers(0, 3))
def test_find_returns_suffixes_starting_with_pattern(symbols, length):
    symbols, patterns = [*symbols, 2**19], [0, 0, 1, 2**19, 2**19, 0, 1, 1, 5, 0]
    array = SuffixArray(np.array(symbols))
    for start, (low, high) in enumerate(
        zip(*array.find(np.array(patterns), np.arange(8), length))
    ):
        pattern = patterns[start : start + length]
        expected = [
            n for n in range(len(symbols)) if symbols[n : n + length] == pattern
        ]
        assert sorted(array.order[low:high]) == expected


@pytest.mark.parametrize(("limit", "is_held"), [(10_000, True), (10, False)])
def test_items_are_cached_between_passes_only_within_size_limit(
    spark, monkeypatch, limit, is_held
):
    monkeypatch.setattr(stored, "MAX_HELD_BYTES", limit)
    items = stored.StoredBenchmark(
        benchmark(spark, [(2, "b, A"), (1, "a b a"), (3, None)])
    )
    (first,), (second,) = items, items
    assert (first is second) == is_held
    assert first.numbers.tolist() == second.numbers.tolist() == [0, 1, 0, 2, 1, 0, 2, 2]


@pytest.mark.parametrize("window", [1, 3, 10])
def test_matches_short_and_long_items_with_large_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, random_text(rng, 300, vocabulary=3)) for n in range(8)]
    rows.append((9, random_text(rng, 40_000, vocabulary=10**7)))
    items = [(n, random_text(rng, n % 14, vocabulary=4)) for n in range(42)]
    items += [
        (50 + n, " ".join(rows[-1][1].split()[100 * n : 101 * n])) for n in range(14)
    ]
    actual = find_benchmark_matches(
        documents(spark, rows).coalesce(1), benchmark(spark, items), window
    )
    assert_same_rows(
        collect_tuples(actual.drop("matches")),
        brute_force.contamination(rows, items, window),
    )


@pytest.mark.parametrize("shard_bytes", [200, 1 << 22])
def test_matches_are_exact_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (n % 25, random_text(rng, rng.randrange(5, 30), vocabulary=3))
        for n in range(30)
    ]
    items += [(None, "école NO\u00a0break"), (90, "Two, words!"), (91, None), (92, "?")]
    items += [(93, "one"), (93, "one"), (94, "ho " * 40)]
    rows = [(n, random_text(rng, rng.randrange(80), vocabulary=4)) for n in range(60)]
    rows += [(70, "ho " * 100_000), (71, items[0][1].upper()), *edge_case_rows(100)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = find_benchmark_matches(
            documents(spark, rows), benchmark(spark, items), 6, shard_bytes
        )
    assert_same_rows(
        collect_tuples(actual.drop("matches")),
        brute_force.contamination(rows, items, 6),
    )


def test_longest_matches_report_document_and_item_offsets(spark):
    items = benchmark(
        spark, [(1, "a b c d e f g"), (2, "x c d e f g h i"), (3, "d e f")]
    )
    docs = documents(spark, [(7, "so: B c d e f g h, and a b"), (8, "c d")])
    assert_same_rows(
        collect_tuples(find_benchmark_matches(docs, items, window=3)),
        [
            (7, 11, 7, ["1", "2", "3"], [(1, 6, "1", 1), (2, 6, "2", 1)]),
            (8, 2, 0, [], []),
        ],
    )


def test_removes_only_contaminated_documents(spark):
    rows = edge_case_rows(10)
    docs = documents(spark, [(1, "He said: to be, or not to be."), *rows])
    clean_docs = remove_contaminated(docs, benchmark(spark, [(1, "To be or not")]))
    assert clean_docs.schema == docs.schema
    assert_same_rows(collect_tuples(clean_docs), collect_tuples(documents(spark, rows)))


def test_empty_tables(spark):
    assert find_benchmark_matches(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    actual = find_benchmark_matches(
        documents(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
    )
    assert_same_rows(collect_tuples(actual), [(1, 1, 0, [], []), (2, 0, 0, [], [])])


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    items = sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force.contamination(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, sample_dir).drop("longest_match")
    assert_same_rows(collect_tuples(actual), expected)
