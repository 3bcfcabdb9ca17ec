"""Import and export tables as CSV, the format of incoming database exports.

The dialect is RFC 4180 with a header. An unquoted empty field is null and ``""`` is the empty
string, so no null sentinel is needed. Quoted fields may contain line breaks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.schema import Table
from shelfwise.sources.stored import REASONS, StoredTable

UNREADABLE_LINE = StructField("unreadable_line", StringType())

# Multiline CSV files aren't splittable, so keep each file small enough for one task.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def export_csv(df: DataFrame, folder: str, *, compressed: bool = False) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip losslessly.

    ``compressed`` files are gzipped and end in ``.csv.gz``. They need no extra read options.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat=_TIME_FORMAT
    )
    writer.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **(_GZIP_OPTIONS if compressed else {})
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with the table's schema, capturing corrupt records in ``unreadable_line``.

    The read fails if a header doesn't match the declared columns.
    """
    # Spark also converts quoted text equal to nullValue to null, so use a value that never occurs.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(StructType([*table.struct, UNREADABLE_LINE]))
        .options(
            **_CSV_OPTIONS, lineSep=line_sep, multiLine=True, nullValue=null_sentinel
        )
        .options(enforceSchema=False, columnNameOfCorruptRecord=UNREADABLE_LINE.name)
        .csv(folder)
    )


def import_csv(
    folder: str, table: Table, target: StoredTable, line_sep: str = "\n"
) -> None:
    """Overwrite a stored table from CSV files, quarantining corrupt records."""
    is_corrupt = col(UNREADABLE_LINE.name).isNotNull()
    reasons = when(is_corrupt, array(lit("UNREADABLE")))
    df = read_csv(target.spark, folder, table, line_sep)
    target.replace(df.withColumn(REASONS.name, reasons))


def unreadable_lines(target: StoredTable) -> DataFrame:
    """Return the corrupt records quarantined by the last import."""
    return target.rejected(StructType([UNREADABLE_LINE])).select(UNREADABLE_LINE.name)
