"""Tests for repeated passage detection against brute-force sliding-window counts."""

import hashlib
import operator
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import queries, repeats, suffix_index
from shelfwise.llm.anchors import SamplingConfig, find_anchors
from shelfwise.llm.repeats import (
    index_corpus,
    remove_repeated_passages,
    find_repeated_passages,
)
from shelfwise.llm.suffix_index import Level, SuffixIndex
from shelfwise.llm.text import TextBatch
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.support import Interrupted, assert_same_rows, collect_tuples

SHORT_SAMPLING = SamplingConfig(length=20, depth=8)
PERIODIC_TEXTS = st.builds(
    operator.mul, st.text("ab\n", max_size=9), st.integers(1, 30)
)


@given(st.lists(st.lists(PERIODIC_TEXTS, max_size=4).map("".join), max_size=4))
def test_each_window_has_one_anchor_and_equal_windows_share_its_offset(texts):
    batch = TextBatch.of(texts)
    anchor_offsets = defaultdict(set)
    starts = []
    for position, lookback, n_windows, n_repeats in zip(
        *vars(find_anchors(batch, SHORT_SAMPLING)).values()
    ):
        for step in range(n_windows * n_repeats):
            start, original = (
                position - lookback + step,
                position - lookback + step % n_windows,
            )
            assert batch.raw[start : start + 20] == batch.raw[original : original + 20]
            anchor_offsets[batch.raw[start : start + 20]].add(position - original)
            starts.append(start)
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) <= SHORT_SAMPLING.reach
        for offsets in anchor_offsets.values()
    )
    starts_by_doc = (
        range(start, start + size - 19)
        for start, size in zip(batch.starts, batch.lengths)
    )
    assert starts == [start for doc_starts in starts_by_doc for start in doc_starts]


def test_spans_are_exact_when_common_passages_span_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_ROWS", 23)
    monkeypatch.setattr(suffix_index, "SCAN_ROWS", 101)
    rng = random.Random(2)

    def make_noise(size):
        return "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=size))

    passages = ["a line that most texts have", "shorter one", "0123456789abcdefghi"]
    rows = [
        (n, make_noise(n % 25) + passages[n % 3] + make_noise(rng.randrange(60)))
        for n in range(240)
    ]
    rows += [(300, "z" * 20), (301, "y" * 21), (302, "xyz" * 50_000), (303, "w" * 19)]
    rows += edge_case_rows(400)
    docs = documents(spark, rows)
    actual = find_repeated_passages(docs, index_corpus(docs, SHORT_SAMPLING))
    assert_same_rows(
        collect_tuples(actual), brute_force.repeats(rows, SHORT_SAMPLING.length)
    )


def test_finds_repeats_across_batches_index_levels_and_restarts(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 150)) for n in range(20)]
    rows[17] = (
        17,
        rows[17][1][:300] + rows[1][1][100:160] + rows[9][1][:21] + rows[17][1][380:],
    )

    def add_batch(batch_id):
        index = SuffixIndex(spark, str(tmp_path), SHORT_SAMPLING)
        index.add(
            f"batch {batch_id}", documents(spark, rows[4 * batch_id : 4 * batch_id + 4])
        )
        return index

    assert [len(add_batch(batch_id).levels) for batch_id in (0, 1, 2, 2, 3)] == [
        1,
        1,
        2,
        2,
        1,
    ]

    def fail_commit(*_):
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(SuffixIndex, "_commit", fail_commit)
        add_batch(4)
    index = add_batch(4)
    assert len(index.levels) == 2 and len(index.obsolete_folders()) == 3
    actual = find_repeated_passages(documents(spark, rows), index)
    assert_same_rows(
        collect_tuples(actual), brute_force.repeats(rows, SHORT_SAMPLING.length)
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path))


def test_small_batch_scans_large_level_in_multiple_tasks(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [(n, random_text(rng, 300)) for n in range(30)]
    new_row = (
        30,
        random_text(rng, 40) + rows[4][1][50:250] + "\0" * 9 + rows[20][1][:20],
    )
    index = SuffixIndex(spark, str(tmp_path), SHORT_SAMPLING)
    index.add("large", documents(spark, rows))
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_TASK", index.levels[0].size // 12)
    index.add("small", documents(spark, [new_row]))
    assert len(index.levels[-1].files) >= 12
    actual = find_repeated_passages(documents(spark, [*rows, new_row]), index)
    assert_same_rows(
        collect_tuples(actual),
        brute_force.repeats([*rows, new_row], SHORT_SAMPLING.length),
    )


def test_scan_prunes_files_by_prefix_range():
    level = Level(
        "", 6, [("a", "0100", "0200"), ("b", "0201", "04ff"), ("c", "0500", "ffff")]
    )
    prefixes = np.frombuffer(bytes.fromhex("0001 0200 0500 8000"), "S2")
    actual = [
        (name, low.hex(), high.hex())
        for name, low, high in level.ranges_around(prefixes)
    ]
    assert actual == [("a", "0200", "0200"), ("c", "0500", "8000")]


def test_removal_preserves_character_boundaries_and_unaffected_rows(spark):
    passage = " the very same passage "
    rows = [
        (1, f"first{passage}é!"),
        (2, f"second{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduped_docs = remove_repeated_passages(
        docs, index_corpus(docs, SHORT_SAMPLING, batches=1)
    )
    assert deduped_docs.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduped_docs),
        collect_tuples(documents(spark, [(1, "first!"), (2, "second?"), *rows[3:]])),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = sample_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force.repeats(rows, 200)
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_passages(spark, small_dir)), expected
    )


def test_duplicate_passages_avoid_per_window_comparisons(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_settle = repeats._settle
    text = random_text(random.Random(7), 400)
    rows = [*((n, text) for n in range(40)), (None, text[:90]), (0, text[200:300])]
    docs = documents(spark, rows)
    index = index_corpus(docs, SHORT_SAMPLING, batches=1)
    original_compare = repeats._compare

    def compare_with_spy(batches, **kwargs):
        def settle_spy(lead, *args):
            comparison_count.add(len(lead))
            return original_settle(lead, *args)

        with mock.patch.object(repeats, "_settle", settle_spy):
            yield from original_compare(batches, **kwargs)

    monkeypatch.setattr(repeats, "_compare", compare_with_spy)
    actual = find_repeated_passages(docs, index)
    assert_same_rows(
        collect_tuples(actual), brute_force.repeats(rows, SHORT_SAMPLING.length)
    )
    assert 0 < comparison_count.value < index.matched_suffixes().count() / 20
