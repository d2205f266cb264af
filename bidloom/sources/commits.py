"""Batch tables that support concurrent writers through lock-free optimistic concurrency control.

A writer stages its rows in its own hidden folder, then claims the next batch number in the commit log by renaming a
folder to ``_commits/<number>``. Only one writer can succeed; the others detect the conflict and retry with the next
number. The committed rows are then renamed into place, so a batch becomes visible to readers atomically. If a writer
is killed before its claim, none of its data is visible. If it is killed afterwards, the next writer completes the
rename. Writers never block each other.

Requires atomic directory renames, as on HDFS, POSIX file systems or object stores with a hierarchical namespace.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from bidloom.sources.batches import Batch, BatchTable, KeyedTable
from bidloom.sources.folders import Folder


class SharedTable(BatchTable):
    """A ``BatchTable`` that supports concurrent writers, within one application or across several."""

    def append(self, df: DataFrame, tag: str) -> None:
        staged_folder = self.stage(df, tag)
        while not self.commit(staged_folder, self.version()):
            pass

    def append_if_unchanged(
        self, df: DataFrame, tag: str, expected_version: int
    ) -> bool:
        staged_folder = self.stage(df, tag)
        if not (is_committed := self.commit(staged_folder, expected_version)):
            self.abandon(staged_folder)
        return is_committed

    def stage(self, df: DataFrame, tag: str) -> Folder:
        """Write ``df`` to a hidden staging folder. Callers may add ``_``-prefixed subfolders before committing."""
        staged_folder = self._staging / f"{uuid.uuid4().hex}-{self._checked(tag)}"
        self._write(df, staged_folder)
        return staged_folder

    def commit(self, staged_folder: Folder, expected_version: int) -> bool:
        """Commit the staged rows as batch ``expected_version + 1``. Return False if another writer claimed it first."""
        number = expected_version + 1
        log_entry = self._log / f"{number:010d}"
        claim = self._log / f"_{staged_folder.name}"
        if not log_entry.exists():
            (claim / staged_folder.name).create()
            # If the entry was created concurrently, the rename fails or moves the claim inside it under a hidden name.
            claim.rename(log_entry)
        if not (committed_names := log_entry.names()):
            raise OSError(f"cannot write the commit {log_entry.path}")
        self._publish(number, committed_names[0])
        return committed_names[0] == staged_folder.name

    def abandon(self, staged_folder: Folder) -> None:
        """Delete the data that ``stage`` wrote, after a commit conflict."""
        file_system, path = (self._staging / staged_folder.name).in_hadoop()
        file_system.delete(path, True)

    @property
    def _log(self) -> Folder:
        return self.folder / "_commits"

    @property
    def _staging(self) -> Folder:
        return self.folder / "_staging"

    def _publish(self, number: int, staged_name: str) -> None:
        """Move a commit's staged rows into place. Safe to call concurrently, as only one rename needs to succeed."""
        batch_folder = self._batch_folder(number, staged_name.partition("-")[2])
        try:
            if not batch_folder.exists() and not (self._staging / staged_name).rename(
                batch_folder
            ):
                raise OSError(f"cannot publish {batch_folder.path}")
        except (OSError, Py4JJavaError):
            if not batch_folder.exists():
                raise

    def _attempts(self) -> list[Batch]:
        """List batches and flag those in the commit log, so one listing replaces a ``_SUCCESS`` check per batch."""
        attempts = super()._attempts()
        logged_numbers = set(map(int, self._log.names()))
        return [
            batch._replace(is_logged=batch.number in logged_numbers)
            for batch in attempts
        ]


class SharedKeyedTable(KeyedTable, SharedTable):
    """A ``KeyedTable`` that supports concurrent writers."""
