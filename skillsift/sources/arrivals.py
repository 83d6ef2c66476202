"""Discover new transcripts in a directory tree and assign each to exactly one numbered batch.

Each batch is written to a journal before its id is exposed, so the id serves as an offset for
replay and recovery. New files can't be detected by modification time (mtime), since a machine may
upload an old file at any point. Instead, a machine's folder is listed only when the folder's mtime
changes, and the listing is compared with 8-byte hashes of the already batched files still present.
Where folders have no mtime, as in object stores, every folder is listed.
"""

from __future__ import annotations

import hashlib
import heapq
import time
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType

from skillsift.sources.remote_files import Folder, modified_micros
from skillsift.transcripts.listing import TRANSCRIPT_SUFFIX

# A folder's mtime has coarse resolution, so it is trusted only after being stable for this long.
SETTLING_SECONDS = 2.0

# Buffer at most this many files, oldest first; the rest are picked up by a later listing.
_FILES_HELD = 1_000_000

_BATCHES_PER_SUMMARY = 100


class Transcript(NamedTuple):
    """Transcript file metadata. Sorts in arrival order; `received_at` is in microseconds."""

    received_at: int
    machine: str
    file_name: str
    byte_count: int


def list_machine_folders(tree: Folder) -> dict[str, int | None]:
    """Map each top-level folder to its modification time, or None if unavailable."""
    entries = tree.entries()
    return {
        name: entry.mtime_ns
        for name, entry in entries
        if entry.type == FileType.Directory
    }


def list_transcripts(tree: Folder, machine: str) -> Iterator[Transcript]:
    """Yield the transcripts directly in a machine's folder, including hidden and empty files."""
    for name, entry in tree.entries(machine):
        if entry.is_file and name.endswith(TRANSCRIPT_SUFFIX):
            yield Transcript(modified_micros(entry), machine, name, entry.size)


class ArrivalBatches:
    """Groups a tree's new files into batches. `last_batch` is the latest batch id (1-based)."""

    def __init__(self, tree: Folder, journal: Folder):
        self._tree, self._journal = tree, journal
        self._waiting: deque[Transcript] = deque()
        self._first_seen: dict[str, tuple[int | None, float]] = {}
        self._settled: dict[str, int] = {}
        self._known: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(0, np.int64))

        last_summary_id, self.last_batch = (
            self._newest(kind) for kind in ("summaries", "batches")
        )
        if last_summary_id:
            summary = journal.read_table(f"summaries/{last_summary_id}")
            for machine, keys in zip(summary["machine"].to_pylist(), summary["keys"]):
                self._known[machine] = keys.values.to_numpy()
        for batch_id in range(last_summary_id + 1, self.last_batch + 1):
            self._remember(self.batch(batch_id))

    def batch(self, batch_id: int) -> list[Transcript]:
        rows = self._journal.read_table(f"batches/{batch_id}").to_pylist()
        return [Transcript(**row) for row in rows]

    def admit(self, max_bytes: int) -> None:
        """Batch any new files, oldest first, up to `max_bytes`. A larger file is batched alone."""
        if not self._waiting:
            self._waiting.extend(heapq.nsmallest(_FILES_HELD, self._new_files()))
        files, batch_bytes = [], 0
        while self._waiting and (
            not files or batch_bytes + self._waiting[0].byte_count <= max_bytes
        ):
            files.append(self._waiting.popleft())
            batch_bytes += files[-1].byte_count
        if not files:
            return
        batch_table = pa.Table.from_pylist([file._asdict() for file in files])
        self._journal.create_table(f"batches/{self.last_batch + 1}", batch_table)
        self.last_batch += 1
        self._remember(files)
        if self.last_batch % _BATCHES_PER_SUMMARY == 0:
            summary = pa.table(
                {"machine": list(self._known), "keys": list(self._known.values())}
            )
            self._journal.create_table(f"summaries/{self.last_batch}", summary)

    def _new_files(self) -> Iterator[Transcript]:
        for machine, mtime in list_machine_folders(self._tree).items():
            if mtime is not None and self._settled.get(machine) == mtime:
                continue
            now = time.monotonic()
            if machine not in self._first_seen or self._first_seen[machine][0] != mtime:
                self._first_seen[machine] = mtime, now
            listed_files = list(list_transcripts(self._tree, machine))
            keys = _hash_file_keys(listed_files)
            is_known = np.isin(keys, self._known[machine])
            self._known[machine] = keys[is_known]
            if (
                is_known.all()
                and now - self._first_seen[machine][1] >= SETTLING_SECONDS
            ):
                self._settled[machine] = mtime
            yield from (listed_files[index] for index in np.flatnonzero(~is_known))

    def _remember(self, files: Iterable[Transcript]) -> None:
        by_machine = defaultdict(list)
        for file in files:
            by_machine[file.machine].append(file)
        for machine, machine_files in by_machine.items():
            self._known[machine] = np.concatenate(
                [self._known[machine], _hash_file_keys(machine_files)]
            )

    def _newest(self, kind: str) -> int:
        names = (name for name, _ in self._journal.entries(kind))
        return max((int(name) for name in names if name.isdigit()), default=0)


def _hash_file_keys(files: Iterable[Transcript]) -> np.ndarray:
    keys = (f"{file.received_at} {file.file_name}".encode() for file in files)
    digests = (hashlib.blake2b(key, digest_size=8).digest() for key in keys)
    return np.frombuffer(b"".join(digests), np.int64)
