"""Streaming updates for the executive dashboard."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.refresh import DailyDashboard
from shelfwise.streaming.job import StreamingJob


class DailyKpis(StreamingJob):
    """Incrementally update the daily dashboard with each micro-batch of movements."""

    @cached_property
    def dashboard(self) -> DailyDashboard:
        return DailyDashboard(self.spark, f"{self.folder}/daily_kpis")

    def start(self, ledger: DataFrame, products: DataFrame) -> StreamingQuery:
        return self._start_batches(
            ledger,
            lambda batch, batch_label: self.dashboard.fold_in(
                batch, products, batch_label
            ),
        )

    def read(self) -> DataFrame:
        return self.dashboard.read()
