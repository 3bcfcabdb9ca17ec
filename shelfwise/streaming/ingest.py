"""Streaming ingestion of the ledger feed."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, to_date, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import sum_or_zero
from shelfwise.functions.dates import days_before
from shelfwise.operators.joins import filter_by_batch_keys
from shelfwise.quality.screening import is_accepted, validate_rows
from shelfwise.schema import LEDGER, LEDGER_FEED
from shelfwise.sources.feeds import deduplicate_deliveries
from shelfwise.sources.stored import LogTable
from shelfwise.sources.table_set import Tables
from shelfwise.streaming.job import StreamingJob


class LedgerIngest(StreamingJob):
    """Writes each delivery exactly once, partitioned by arrival date, quarantining invalid rows.

    Deduplicates against the target table to avoid unbounded streaming state. Duplicates share an
    arrival time, so only the partitions for the batch's dates are scanned.
    """

    @cached_property
    def table(self) -> LogTable:
        schema = LEDGER_FEED.struct.add("received_date", "date")
        layout = {"partition_by": ["received_date"], "arranged_by": ["feed_id"]}
        return LogTable(self.spark, f"{self.folder}/deliveries", schema, **layout)

    def start(self, feed: DataFrame, parent_tables: Tables) -> StreamingQuery:
        """Start consuming the ledger feed, validating foreign keys against ``parent_tables``."""
        dated_df = feed.withColumn("received_date", to_date("received_at"))
        return self._start_batches(dated_df, partial(self._land, parent_tables))

    def read(self) -> DataFrame:
        """Return landed, quarantined and late counts and the net quantity per arrival date.

        A landed delivery is late if it arrived more than a day after its transaction.
        """
        is_late = col("transaction_date") < days_before(col("received_at"), 1)
        return (
            self.table.offered()
            .groupBy("received_date")
            .agg(
                count_if(is_accepted()).alias("landed_count"),
                count_if(~is_accepted()).alias("quarantined_count"),
                count_if(is_accepted() & is_late).alias("late_count"),
                sum_or_zero(when(is_accepted(), col("quantity_change"))).alias(
                    "net_quantity"
                ),
            )
        )

    def _land(self, parent_tables: Tables, batch_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            return
        new_df = deduplicate_deliveries(batch_df)
        if self.table.exists():
            arrival_day = unix_date("received_date")
            batch_days = batch_df.agg(collect_set(arrival_day)).first()[0]
            existing_df = self.table.offered().filter(arrival_day.isin(batch_days))
            new_df = new_df.join(
                filter_by_batch_keys(existing_df, batch_df, "feed_id"),
                "feed_id",
                "left_anti",
            )
        validated_df = validate_rows(new_df, LEDGER_FEED, parent_tables, LEDGER.key)
        self.table.append(validated_df.hint("rebalance", "received_date"), label)
