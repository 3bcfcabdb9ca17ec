"""Notify sessions when this application writes to a database that backs their views."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

from shelfwise.runtime.filesystem import HadoopPath

_watchers: dict[SparkSession, tuple[str, Callable[[set[str]], None]]] = {}
# Names of the changed tables in each folder whose notifications are deferred.
_held: dict[str, set[str]] = {}
_callback_lock = RLock()


def watch_folder(
    spark: SparkSession, folder: str | None, callback: Callable[[set[str]], None]
) -> None:
    """Register ``callback`` to receive the changed table names after commits in ``folder``.

    A session watches one folder at a time. Pass ``None`` as the folder to unregister.
    """
    with _callback_lock:
        _watchers.pop(spark, None)
        if folder is not None:
            _watchers[spark] = HadoopPath(spark, folder).uri(), callback


@contextmanager
def announced_together(spark: SparkSession, folder: str) -> Iterator[None]:
    """Batch commit notifications for ``folder`` into one, sent on exit even if the job fails."""
    folder_uri = HadoopPath(spark, folder).uri()
    changed_tables = _held.setdefault(folder_uri, set())
    try:
        yield
    finally:
        _held.pop(folder_uri, None)
        if changed_tables:
            _notify_watchers(spark, folder_uri, changed_tables)


def notify_table_changed(spark: SparkSession, table_folder: str) -> None:
    if not _watchers:
        return
    folder_uri, _, table_name = HadoopPath(spark, table_folder).uri().rpartition("/")
    if (changed_tables := _held.get(folder_uri)) is not None:
        changed_tables.add(table_name)
    else:
        _notify_watchers(spark, folder_uri, {table_name})


def _notify_watchers(spark: SparkSession, folder_uri: str, names: set[str]) -> None:
    for session, (watched_uri, callback) in list(_watchers.items()):
        if watched_uri == folder_uri and session.sparkContext is spark.sparkContext:
            with _callback_lock:
                callback(names)
