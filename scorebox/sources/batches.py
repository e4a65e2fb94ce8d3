"""Commit log for a table's batches.

Plain Parquet has no transactions, so each batch is written to its own directory and becomes visible only once
an empty commit marker exists. No rename is required, so the protocol is also safe on object stores.

    _batches/batch_number=7/      data files of batch 7
    _batches/compacted-7-T/       compaction of batches up to 7 and the table's base files up to watermark T
    _batches/tried/NAME/7         commit attempt for batch NAME as number 7
    _batches/done/0/7-NAME        its commit marker; markers are sharded 1,000 per directory
    _batches/compactions/7-T      marks the compacted directory as complete and verified
    ../_TABLE.absorbed/NAME       batch NAME was committed before the last overwrite, which clears the table directory

Lookups never list all markers, so a stream that commits every few seconds doesn't slow down as the log grows.
"""

from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from scorebox.sources.filesystem import Location

BATCH_NUMBER_COLUMN = "batch_number"
MARKERS_PER_FOLDER = 1000


class Compaction(NamedTuple):
    """The data a compaction replaces: batches up to `last_batch` and base files up to the `own_files_mark` watermark.

    For a streaming sink, the watermark is a timestamp in microseconds before which the files were written.
    Otherwise it is the number of files replaced so far, which are listed in the compaction's manifest.
    """

    last_batch: int
    own_files_mark: int


def _zero_pad(number: int) -> str:
    return f"{number:018}"


def _file_name(batch: str) -> str:
    return f"batch-{quote(batch, safe='')}"


@dataclass(frozen=True)
class BatchLog:
    """Marker-based commit log for one table. Supports a single writer and a single concurrent compactor."""

    spark: SparkSession
    table_path: str

    @property
    def folder(self) -> str:
        return f"{self.table_path}/_batches"

    def batch_folder(self, number: int) -> str:
        return f"{self.folder}/{BATCH_NUMBER_COLUMN}={number}"

    def compacted_folder(self, compaction: Compaction) -> str:
        return f"{self.folder}/compacted-{compaction.last_batch}-{compaction.own_files_mark}"

    def number_of(self, batch: str) -> int:
        """Return the 1-based number of a named batch, or 0 if it has not been committed."""
        number = int(self._at(f"tried/{_file_name(batch)}/*").last_match() or 0)
        return number if number and self._done(number, batch).exists() else 0

    def has(self, batch: str) -> bool:
        return self.number_of(batch) > 0 or self._absorbed(_file_name(batch)).exists()

    def absorb(self, source: "BatchLog") -> None:
        """Mark every batch in `source` as committed, outside the table directory so the markers survive overwrites."""
        committed = {
            marker.partition("-")[2] for marker in source._at("done/*/*").all_matches()
        }
        for name in committed.union(source._absorbed("*").all_matches()).difference(
            self._absorbed("*").all_matches()
        ):
            self._absorbed(name).make_folder()

    def replaced_files(self, compaction: Compaction | None) -> set[int]:
        """Return the IDs of the base files in the table directory that `compaction` replaces."""
        manifest = self._listing(compaction) if compaction else None
        return (
            set(map(int, manifest.read_text().split()))
            if manifest and manifest.exists()
            else set()
        )

    def last_number(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        latest_shard = self._at("done/*").last_match()
        # A crash between creating a shard directory and writing its first marker leaves the shard empty.
        for shard in range(int(latest_shard or -1), -1, -1):
            if marker := self._at(f"done/{_zero_pad(shard)}/*").last_match():
                return int(marker.partition("-")[0])
        return 0

    def last_compaction(self) -> Compaction | None:
        marker = self._at("compactions/*").last_match()
        return Compaction(*map(int, marker.split("-"))) if marker else None

    def superseded_folders(self) -> list[str]:
        """Return the batch and compacted directories superseded by the latest compaction. New readers skip them."""
        latest = self.last_compaction()
        if not latest:
            return []
        batch_numbers = sorted(
            int(name.partition("=")[2])
            for name in self._at(f"{BATCH_NUMBER_COLUMN}=*").all_matches()
        )
        compactions = sorted(
            Compaction(*map(int, name.split("-")[1:]))
            for name in self._at("compacted-*").all_matches()
        )
        return [
            *(
                self.batch_folder(number)
                for number in batch_numbers
                if number <= latest.last_batch
            ),
            *(
                self.compacted_folder(compaction)
                for compaction in compactions
                if compaction < latest
            ),
        ]

    def mark_batch(self, number: int, batch: str) -> None:
        self._at(f"tried/{_file_name(batch)}/{_zero_pad(number)}").make_folder()
        self._done(number, batch).create()

    def mark_number(self, number: int) -> None:
        """Write the commit marker for an unnamed batch."""
        self._done(number, "").create()

    def mark_compaction(self, compaction: Compaction, replaced_files: set[int]) -> None:
        if replaced_files:
            self._listing(compaction).create("\n".join(map(str, replaced_files)))
        self._at("compactions/" + "-".join(map(_zero_pad, compaction))).create()

    def _listing(self, compaction: Compaction) -> Location:
        return Location(
            self.spark, f"{self.compacted_folder(compaction)}/_replaced_files"
        )

    def _absorbed(self, name: str) -> Location:
        parent, separator, table_name = self.table_path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}_{table_name}.absorbed/{name}")

    def _done(self, number: int, batch: str) -> Location:
        return self._at(
            f"done/{_zero_pad(number // MARKERS_PER_FOLDER)}/{_zero_pad(number)}-{_file_name(batch)}"
        )

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")
