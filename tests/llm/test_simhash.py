"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from shelfwise.llm import queries
from shelfwise.llm.hamming import find_hamming_edges, plan_buckets
from shelfwise.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows
from tests.support import assert_same_rows, collect_tuples


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    min_doc_ids = {}
    for group in brute_force.components(fingerprints, 4):
        ids = (
            n
            for (n, _), value in zip(rows, fingerprints)
            if value in group and n is not None
        )
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, value, min_doc_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    versions = [random_text(rng, 600)]
    for _ in range(30):
        versions.append(f"{versions[-1].split(' ', 2)[2]} {random_text(rng, 2)}")
    unrelated = [random_text(rng, size) for size in (*range(8), 20_000)]
    reformatted = versions[0].upper().replace(" ", " \r\n")
    return [
        *enumerate([*unrelated, *versions, reformatted]),
        (None, versions[3]),
        *edge_case_rows(100),
    ]


def test_groups_match_brute_force_connected_components(spark, rows):
    actual = collect_tuples(find_near_duplicate_groups(documents(spark, rows)))
    unsigned = [(doc_id, value % 2**64, group) for doc_id, value, group in actual]
    assert_same_rows(unsigned, expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [
        (row.doc_id, brute_force.simhash(row.text), row.doc_id)
        for row in deduped_df.collect()
    ]
    expected = expected_groups(rows)
    assert set(actual) <= set(expected)
    assert len(actual) == len(brute_force.components([row[1] for row in expected], 4))


@pytest.mark.parametrize("pool_size", [10_000, 20])
def test_connectivity_is_preserved_across_tiles_and_pools(
    spark, no_broadcasts, pool_size
):
    rng = random.Random(pool_size)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.choice([1, 4, 4, 5]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    groups = {value: frozenset([value]) for value in signed}
    for src, dst in find_hamming_edges(
        fingerprints_df, 4, tile_size=16, pool_size=pool_size
    ).collect():
        groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    assert set(groups.values()) == brute_force.components(signed, 4)


@pytest.mark.parametrize(("count", "masks"), [(10**5, 1), (10**8, 5), (10**11, 15)])
def test_any_four_bits_are_excluded_by_at_least_one_mask(count, masks):
    bucket_masks, _ = plan_buckets(count, 4, 65_536)
    assert len(bucket_masks) == masks
    for bits in combinations(range(50, 64), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in bucket_masks)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicates_query_on_sample_documents(spark, small_dir):
    expected = expected_groups(sample_rows(small_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, small_dir)),
        [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected],
    )
