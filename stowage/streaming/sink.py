"""A streaming sink that commits every micro-batch to a table exactly once."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stowage.catalog.names import TableName
from stowage.catalog.registry import Catalog
from stowage.catalog.table import Table
from stowage.errors import ConcurrentModification, InvalidOption
from stowage.options import StreamOptions
from stowage.session import overridden_setting
from stowage.sinks.maintenance import compact
from stowage.sinks.writer import MicroBatchId, write_table
from stowage.sources.files import batched_listing
from stowage.storage import Storage

_SAVE_MODES = {"append": "append", "complete": "overwrite"}
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# The sink periodically compacts data directories smaller than this.
_SMALL_SIZE_THRESHOLD_BYTES = 2**24

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)


class TableSink:
    """A ``foreachBatch`` handler that writes a stream to a table.

    In append mode each micro-batch is appended to the table; in complete mode it overwrites the
    table. Writes are idempotent: the batch ID is committed together with the data, so a batch
    that Spark replays after a restart is skipped.
    """

    def __init__(
        self,
        catalog: Catalog,
        name: TableName,
        checkpoint: str | None,
        output_mode: str,
        options: StreamOptions,
    ):
        if not checkpoint:
            raise InvalidOption("A stream into a table needs a checkpoint location")
        if output_mode.lower() not in _SAVE_MODES:
            raise InvalidOption(
                f"A table takes output mode append or complete, not {output_mode}"
            )
        self._catalog = catalog
        self._name = name
        self._checkpoint = Storage(catalog.spark, checkpoint)
        self._output_mode = output_mode.lower()
        save_mode = _SAVE_MODES[self._output_mode]
        self._options = replace(
            options, mode=save_mode, partition_overwrite_mode="STATIC"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for this sink. The caller sets the trigger and starts it."""
        writer = stream_df.writeStream.outputMode(self._output_mode).foreachBatch(self)
        return writer.option("checkpointLocation", self._checkpoint.root)

    def catch_up(
        self, stream_df: DataFrame, batch_handler: BatchHandler | None = None
    ) -> None:
        """Process all available data, then stop. ``batch_handler`` must call this sink."""
        spark = stream_df.sparkSession
        state_partitions = self._options.state_partitions
        writer = (
            self.writer(stream_df)
            .foreachBatch(batch_handler or self)
            .trigger(availableNow=True)
        )
        # A streaming query copies the session config on start, so it can be restored right away.
        with ExitStack() as stack:
            stack.enter_context(batched_listing(spark))
            if state_partitions is not None:
                stack.enter_context(
                    overridden_setting(spark, _STATE_PARTITIONS_KEY, state_partitions)
                )
            query = writer.start()
        query.awaitTermination()

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        micro_batch_id = MicroBatchId(self._stream_id, batch_id)
        if table := write_table(
            self._catalog, batch_df, self._name, self._options, micro_batch_id
        ):
            if (
                self._options.compact_every
                and (batch_id + 1) % self._options.compact_every == 0
            ):
                self._compact(table)
            return
        _log.info(
            "Skipped micro-batch %d, which %s already holds", batch_id, self._name
        )
        if self._checkpoint.exists(f"{self._checkpoint.root}/state"):
            # Stateful operators commit state only when the batch runs, so run it and discard the output.
            batch_df.write.format("noop").mode("append").save()

    def _compact(self, table: Table) -> None:
        try:
            compact(self._catalog, table, _SMALL_SIZE_THRESHOLD_BYTES)
        except ConcurrentModification as error:
            _log.info("Left the compaction for next time: %s", error)

    @cached_property
    def _stream_id(self) -> str:
        """The checkpointed query ID, stable across restarts but new for a fresh checkpoint."""
        return json.loads(
            self._checkpoint.read_text(f"{self._checkpoint.root}/metadata")
        )["id"]


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query, process all available data and wait for termination."""
    writer.trigger(availableNow=True).start().awaitTermination()
