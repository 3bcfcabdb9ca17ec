"""Filter pages using allowlists and blocklists of hosts and paths.

Rules are compiled into sorted digest arrays that each executor memory-maps. A URL's host and its
parent domains are looked up first to get the path lengths used in their rules. Only path prefixes
of those lengths are then probed. Pages are never shuffled, and rules for other hosts add no work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelfwise.llm.mapped_table import MappedTable
from shelfwise.llm.tasks import checkpoint_to_parquet
from shelfwise.operators.joins import lookup_join

MAX_MAPPED_BYTES = 8 * 1024**3
# In addition to its key, an entry stores a digest, an offset, and a verdict or path length list.
_ENTRY_BYTES = 16
_LENGTH_BYTES = 4
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlFilter:
    """URL rules compiled from rows of ``verdict`` (allow or block), ``host`` and ``path``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    or empty path matches every path. Rules without a host or verdict are ignored. Any verdict other
    than allow blocks, as do duplicate rules with conflicting verdicts.

    Rule sets larger than ``max_mapped_bytes`` aren't copied to the executors. Matching falls back
    to a join on the lookup keys, with the same result.
    """

    def __init__(
        self, rules: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> None:
        path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
        deduped_rules = checkpoint_to_parquet(
            rules.filter((col("host") != "") & isnotnull("verdict"))
            .groupBy(_lower_case(col("host")).alias("host"), path.alias("path"))
            .agg(bool_and(lower("verdict") == "allow").alias("value"))
        )
        self._rules = deduped_rules.select(concat("host", "path").alias("key"), "value")
        # The sets of path lengths and label counts are bounded by the longest rule's length.
        by_host = deduped_rules.groupBy(col("host").alias("key"))
        self._hosts = checkpoint_to_parquet(
            by_host.agg(collect_set(F.length("path")).alias("value"))
        )
        host_bytes, self._label_counts = self._hosts.agg(
            _total_bytes(size("value") * _LENGTH_BYTES),
            sort_array(collect_set(size(split("key", r"\.")))),
        ).first()
        (rule_bytes,) = self._rules.agg(_total_bytes(lit(0))).first()
        self._mapped = None
        if host_bytes + rule_bytes <= max_mapped_bytes:
            self._mapped = (
                MappedTable(self._hosts, host_bytes),
                MappedTable(self._rules, rule_bytes),
            )

    def judge(self, pages: DataFrame, default: str = "allow") -> DataFrame:
        """Return each ``page_id`` with its ``host``, ``path``, matching ``rule`` and ``verdict``.

        The host is parsed from ``url``, from the first ``://`` up to ``/``, ``?`` or ``#``, with
        ASCII letters lowercased. The path continues up to ``?`` or ``#``. Both are empty if the URL
        is null or has no ``://``. The longest matching rule applies, with ties going to the one
        that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.
        """
        host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
        parsed = pages.select(
            "page_id", _lower_case(host).alias("host"), path.alias("path")
        )
        parsed = parsed.fillna("", ["host", "path"])
        matched = (
            self._by_join(parsed) if self._mapped is None else self._by_probes(parsed)
        )
        verdict = when(col("best.allows"), "allow").when(~col("best.allows"), "block")
        return matched.select(
            *parsed.columns,
            col("best.key").alias("rule"),
            verdict.otherwise(default).alias("verdict"),
        )

    def _domains(self) -> Column:
        """Return the host suffixes that have the same label count as some rule's host."""
        suffixes = transform(
            lit(self._label_counts).cast("array<int>"),
            lambda count: call_function(
                "substring_index", col("host"), lit("."), -count
            ),
        )
        return array_distinct(suffixes)

    def _by_probes(self, parsed: DataFrame) -> DataFrame:
        hosts, rules = self._mapped
        return (
            parsed.withColumn("domains", self._domains())
            .withColumn("lengths", hosts.look_up("domains"))
            .withColumn(
                "keys", flatten(array_compact(zip_with("domains", "lengths", _keys)))
            )
            .withColumn("verdicts", rules.look_up("keys"))
            .withColumn("best", array_max(zip_with("keys", "verdicts", _ranked_rule)))
        )

    def _by_join(self, parsed: DataFrame) -> DataFrame:
        pages = parsed.withColumn("address", concat("host", "path"))
        domains = (
            pages.drop("page_id").distinct().withColumn("key", explode(self._domains()))
        )
        lookup_keys = lookup_join(
            domains, self._hosts, "key", spread_by="address"
        ).select("address", explode(_keys(col("key"), col("value"))).alias("key"))
        best_matches = (
            lookup_join(
                checkpoint_to_parquet(lookup_keys),
                self._rules,
                "key",
                spread_by="address",
            )
            .groupBy("address")
            .agg(F.max(_ranked_rule(col("key"), col("value"))).alias("best"))
        )
        return lookup_join(pages, best_matches, "address", "left", spread_by="page_id")


def _total_bytes(value_bytes: Column) -> Column:
    return coalesce(F.sum(octet_length("key") + value_bytes + _ENTRY_BYTES), lit(0))


def _keys(domain: Column, lengths: Column) -> Column:
    """Build lookup keys by appending each path prefix of the given lengths to the domain."""
    prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
    return transform(
        prefix_lengths, lambda length: concat(domain, left("path", length))
    )


def _lower_case(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _ranked_rule(key: Column, allows: Column) -> Column:
    rule = struct(
        F.length(key).alias("length"), key.alias("key"), allows.alias("allows")
    )
    return when(allows.isNotNull(), rule)
