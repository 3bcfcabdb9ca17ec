"""Per-category extracts of the category report, for BI tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, left, lit, lower, regexp_replace, xxhash64

from shelfwise.functions.dates import DateLike
from shelfwise.sales.categories import ranked_category_performance
from shelfwise.sources.stored import StoredTable

MAX_SLUG_LENGTH = 40


def write_category_extracts(
    ledger: DataFrame, products: DataFrame, start: DateLike, end: DateLike, folder: str
) -> StoredTable:
    """Overwrite the extracts in ``folder``, writing one partition directory per category.

    The category is also stored in the files, since a directory name can't hold arbitrary text.
    """
    report = ranked_category_performance(ledger, products, start, end)
    extracts = StoredTable(
        ledger.sparkSession, folder, report.schema, partition_by=["extract"]
    )
    # Rebalancing coalesces a small category into one file and splits a large one across many.
    extracts.replace(
        report.withColumn("extract", _category_folder_name()).hint(
            "rebalance", "extract"
        )
    )
    return extracts


def _category_folder_name() -> Column:
    """Build a readable slug of the category, with a hash suffix to avoid collisions."""
    slug = regexp_replace(lower("category"), "[^a-z0-9]+", "_")
    return concat_ws("_", left(slug, lit(MAX_SLUG_LENGTH)), F.hex(xxhash64("category")))
