"""Test URL filtering against a brute-force scan of the rules. All URLs are synthetic."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import mapped_table, queries, urls
from shelfwise.llm.digest_array import DigestArray, write_digest_array
from shelfwise.llm.urls import UrlFilter
from shelfwise.sql_twins import get_reference_sql
from tests.llm.brute_force import lower
from tests.support import assert_same_rows, collect_tuples

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string, host string, keys string, best string"
EDGE_CASE_URLS = [
    *(None, "", "a.example/x", "://", "http://", "http:///x", "http://a.example"),
    *(
        "HTTP://B.A.EXAMPLE/X#/",
        "http://É.example/é/x",
        "http://.example/",
        "http://aexample/x",
    ),
    *("x://a.example?/", "http://a.example:80/x", "a?u=http://a.example/x\ny://z"),
    "http://a.example/" + "x" * 100_000,
]


def expected_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "block"))[1:]


def test_digest_collisions_are_resolved_by_key(tmp_path):
    with open(tmp_path / "array", "wb") as file:
        write_digest_array(
            file, pa.table({"digest": [9, -4, 9, 9], "key": ["a", "b", "c", "d"]})
        )
    array = DigestArray(str(tmp_path / "array"))
    row_indices = array.find(
        np.array([9, 9, 9, -4, -4, -5, 10]), pa.array(list("daxbaba"))
    )
    assert row_indices.tolist() == [3, 1, -1, 0, -1, -1, -1]


@pytest.mark.parametrize("max_mapped_bytes", [urls.MAX_MAPPED_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_mapped_bytes):
    monkeypatch.setattr(mapped_table, "SHARD_BYTES", 100)
    rng = random.Random(10)

    def make_host_and_path():
        labels = [
            *rng.choices("ab", k=rng.randrange(4)),
            rng.choice(["example", "test"]),
        ]
        return ".".join(labels), "/" + "".join(rng.choices("x/é", k=rng.randrange(5)))

    rules = [(rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(40)]
    rules += [
        ("allow", "a.example", ""),
        ("allow", "test", "/x"),
        ("block", "test", "/x"),
    ]
    raw_rules = [
        *rules[:-3],
        ("ALLOW", "A.Example", None),
        ("allow", "test", "x"),
        rules[-1],
    ]
    raw_rules += [(None, "example", "/"), ("block", None, "/"), ("block", "", "")]
    page_urls = [
        *("https://{}{}?q".format(*make_host_and_path()) for _ in range(300)),
        *EDGE_CASE_URLS,
    ]
    pages = [
        (n % 290 or None, url, "h", "k", "b") for n, url in enumerate(page_urls)
    ] * 2

    url_filter = UrlFilter(
        spark.createDataFrame(raw_rules, RULES_SCHEMA), max_mapped_bytes
    )
    result_df = url_filter.judge(
        spark.createDataFrame(pages, PAGES_SCHEMA), default="block"
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(page[0], *expected_verdict(page[1], rules)) for page in pages],
    )


def test_handles_empty_rules_and_empty_pages(spark):
    url_filter = UrlFilter(spark.createDataFrame([], RULES_SCHEMA))
    pages_df = spark.createDataFrame([(1, "http://a.test/x", "", "", "")], PAGES_SCHEMA)
    assert collect_tuples(url_filter.judge(pages_df)) == [
        (1, "a.test", "/x", None, "allow")
    ]
    assert url_filter.judge(pages_df.limit(0)).isEmpty()


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(get_reference_sql("url_verdicts")).fetchall()
    assert_same_rows(collect_tuples(queries.url_verdicts(spark, sample_dir)), expected)
