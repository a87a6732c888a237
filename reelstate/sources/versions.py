"""Tables that grow by what changes: a snapshot, and the rows that each later version wrote.

A version stores only its own rows, so the cost of a run follows the size of its batch.  The current table
is the snapshot without the keys written since, and of those keys the rows of their newest version.  Rows
that share a key are replaced together, as the credits of one person on one title are.

``compact`` folds versions into a new snapshot.  Readers keep to the old one until the entry in the
snapshot's log appears, which is written last.  A run that failed before leaves rows that no reader sees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstate.sources.lake import Cursor, Lake


@dataclass
class VersionedTable:
    """One such table of ``lake``: ``name`` holds the versions, ``<name>_snapshot`` the snapshots.

    One writer is assumed.  ``keys`` may be NULL in rows that are never replaced.
    """

    lake: Lake
    name: str
    keys: Sequence[str]
    _marker: list[Cursor | None] = field(default_factory=list, repr=False)

    @property
    def snapshot_name(self) -> str:
        return f"{self.name}_snapshot"

    def _newest_snapshot(self) -> Cursor | None:
        """Entry of the newest complete snapshot: its number, and as ``bound`` the last version in it."""
        if not self._marker:
            self._marker.append(self.lake.cursor(self.snapshot_name))
        return self._marker[0]

    @property
    def folded(self) -> int:
        """The last version that the snapshot contains, or 0."""
        marker = self._newest_snapshot()
        return marker.bound if marker else 0

    def write(self, rows: DataFrame, version: int) -> None:
        """Store what ``version`` writes; repeating a version replaces its rows."""
        self.lake.write_partition(rows, self.name, version)

    def changes(self, after: int, until: int) -> DataFrame:
        """Rows written by the versions after ``after`` up to ``until``; those must not be folded yet."""
        if after < self.folded:
            raise ValueError(f"versions up to {self.folded} of {self.name} are folded into a snapshot; version {after + 1} can't be read alone")
        schema = self._snapshot().schema if self.folded else None
        rows = self.lake.read_partitioned(self.name, schema)
        return rows.where((F.col("batch_version") > after) & (F.col("batch_version") <= until))

    def _snapshot(self) -> DataFrame:
        return self.lake.read_snapshot(self.snapshot_name, self._newest_snapshot().version)

    def read(self, until: int) -> DataFrame:
        """The table as version ``until`` left it."""
        keys = list(self.keys)
        if until <= self.folded:
            if until < self.folded:
                raise ValueError(f"{self.name} as of version {until} is gone; its snapshot has version {self.folded}")
            return self._snapshot()
        written = self.changes(self.folded, until)
        if until - self.folded > 1:
            newest = F.max("batch_version").over(Window.partitionBy(*keys))
            written = written.withColumn("_newest", newest).where(F.col("batch_version") == F.col("_newest")).drop("_newest")
        if not self.folded:
            return written
        base = self._snapshot()
        return base.join(written.select(*keys).distinct(), keys, "left_anti").select(*base.columns).unionByName(written)

    def replace(self, rows: DataFrame, until: int) -> list[str]:
        """Make ``rows`` the whole table as of version ``until``; readers see them once they are complete.

        Then the snapshot before and all versions up to ``until`` are removed, as far as this lake
        object wrote them.  Returns the folders that others wrote and that are no longer read.
        """
        marker = self._newest_snapshot()
        number = marker.version + 1 if marker else 1
        self.lake.write_snapshot(rows, self.snapshot_name, number)
        entry = Cursor(number, bound=until)
        self.lake.advance(self.snapshot_name, entry)
        obsolete = [self.lake.path(self.name, f"batch_version={version}") for version in range((marker.bound if marker else 0) + 1, until + 1)]
        if marker:
            obsolete.append(self.lake.path(self.snapshot_name, f"v={marker.version}"))
        self._marker[:] = [entry]
        return self.lake.discard(obsolete)

    def compact(self, until: int) -> list[str]:
        """Fold all versions up to ``until`` into a new snapshot; repeating it changes nothing.  Returns what ``replace`` does."""
        return self.replace(self.read(until), until) if until > self.folded else []
