"""Metadata for a table version: its definition and Parquet data folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import StructType

from stowage.catalog.names import TableName
from stowage.catalog.partitioning import (
    PARTITION_COLUMN,
    Partitioning,
    RangePartitioning,
    TimePartitioning,
)

#: The Hive-style partition column that identifies which write produced a row.
BATCH_COLUMN = "_batch"
#: Spark's folder name for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class Kind(str, Enum):
    """The type of a catalog entry. Only TABLE is writable."""

    TABLE = "TABLE"
    SNAPSHOT = "SNAPSHOT"
    EXTERNAL = "EXTERNAL"
    VIEW = "VIEW"
    MATERIALIZED_VIEW = "MATERIALIZED_VIEW"
    ALIAS = "ALIAS"


class Segment(NamedTuple):
    """The output of one write to one partition. Rows are replaced at segment granularity."""

    #: Relative to the warehouse root.
    folder: str
    #: None for both the null time partition and unpartitioned tables.
    partition: int | None


@dataclass(frozen=True)
class Batch:
    """The output of one write. Its files are immutable, but a table may stop referencing some."""

    #: Relative to the warehouse root.
    folder: str
    #: The partitions still referenced; empty for an unpartitioned table.
    partitions: tuple[int | None, ...]
    #: Available only while the entire batch is referenced.
    row_count: int | None
    byte_count: int | None

    @property
    def is_whole(self) -> bool:
        return self.row_count is not None

    @property
    def id(self) -> str:
        """The value of ``BATCH_COLUMN`` for this batch's rows."""
        return self.folder.rpartition("=")[2]

    @property
    def segments(self) -> list[Segment]:
        def build_segment(partition: int | None) -> Segment:
            path_value = NULL_FOLDER if partition is None else partition
            return Segment(f"{self.folder}/{PARTITION_COLUMN}={path_value}", partition)

        return list(map(build_segment, self.partitions)) or [Segment(self.folder, None)]

    @staticmethod
    def partitions_among(names: Iterable[str]) -> tuple[int | None, ...]:
        """Parse partition numbers from the entry names in a batch folder."""
        values = [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return tuple(None if value == NULL_FOLDER else int(value) for value in values)


@dataclass(frozen=True)
class ExternalFiles:
    """Externally managed files that are read in place."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CommitInfo:
    """The operation that created a table version, and its write metrics."""

    operation: str
    save_mode: str | None = None
    write_method: str | None = None
    format: str | None = None
    row_count: int = 0
    byte_count: int = 0
    file_count: int = 0
    #: The tables and folders that the rows were read from.
    inputs: tuple[str, ...] = ()
    job_labels: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """Immutable metadata for a table version. Each commit creates a new instance."""

    name: TableName
    schema: StructType
    kind: Kind = Kind.TABLE
    description: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)

    partitioning: Partitioning | None = None
    partition_expiration_ms: int | None = None
    require_partition_filter: bool = False
    clustering: tuple[str, ...] = ()

    #: The data source; which fields apply depends on ``kind``.
    batches: tuple[Batch, ...] = ()
    files: ExternalFiles | None = None
    query: str | None = None
    target: TableName | None = None
    #: For a materialized view, the state of each source table as of the last refresh.
    built_from: Mapping[str, str] = field(default_factory=dict)
    #: The last micro-batch that each stream has committed.
    streams: Mapping[str, int] = field(default_factory=dict)

    version: int = 0
    commit_time_ms: int = 0
    event: CommitInfo = CommitInfo("create")

    @property
    def partitions(self) -> set[int | None]:
        """The partition numbers of all non-empty partitions."""
        return {partition for batch in self.batches for partition in batch.partitions}

    @property
    def segments(self) -> set[Segment]:
        return {segment for batch in self.batches for segment in batch.segments}

    def keeping(self, segments: set[Segment]) -> Table:
        """Return a copy of this version restricted to ``segments``."""
        batches = []
        for batch in self.batches:
            batch_segments = batch.segments
            retained_partitions = tuple(
                segment.partition for segment in batch_segments if segment in segments
            )
            if len(retained_partitions) == len(batch_segments):
                batches.append(batch)
            elif retained_partitions:
                batches.append(
                    Batch(
                        batch.folder,
                        retained_partitions,
                        row_count=None,
                        byte_count=None,
                    )
                )
        return replace(self, batches=tuple(batches))

    def only(self, partitions: set) -> Table:
        """Return a copy of this partitioned table version restricted to ``partitions``."""
        return self.keeping(
            {segment for segment in self.segments if segment.partition in partitions}
        )

    def without(self, partitions: set) -> Table:
        return self.only(self.partitions - partitions)

    def expired(self, partitions: set, now_ms: int) -> set:
        """Return the partitions that start at least ``partition_expiration_ms`` before ``now_ms``.

        The null partition and snapshots never expire.
        """
        if self.partition_expiration_ms is None or self.kind is not Kind.TABLE:
            return set()
        cutoff_micros = (now_ms - self.partition_expiration_ms) * 1000
        return self.partitioning.holding(partitions, None, cutoff_micros)

    def unexpired(self, now_ms: int) -> Table:
        """Return this version as readers see it at ``now_ms``, excluding expired partitions."""
        expired_partitions = self.expired(self.partitions, now_ms)
        return self.without(expired_partitions) if expired_partitions else self

    def to_record(self) -> dict:
        return asdict(replace(self, schema=self.schema.jsonValue()))

    @classmethod
    def from_record(cls, record: dict) -> Table:
        partitioning = record["partitioning"]
        files = record["files"]
        commit_info = record["event"]
        partitioning_cls = (
            TimePartitioning
            if partitioning and "period" in partitioning
            else RangePartitioning
        )
        parsed_fields = {
            "name": TableName(**record["name"]),
            "schema": StructType.fromJson(record["schema"]),
            "kind": Kind(record["kind"]),
            "partitioning": partitioning and partitioning_cls(**partitioning),
            "clustering": tuple(record["clustering"]),
            "batches": tuple(
                Batch(**batch | {"partitions": tuple(batch["partitions"])})
                for batch in record["batches"]
            ),
            "files": files and ExternalFiles(**files),
            "target": record.get("target") and TableName(**record["target"]),
            "event": CommitInfo(
                **commit_info | {"inputs": tuple(commit_info["inputs"])}
            ),
        }
        return cls(**record | parsed_fields)
