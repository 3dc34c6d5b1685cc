"""Read metrics collected while the consuming job runs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id


class TransferMetrics(NamedTuple):
    """Rows and bytes read or written, and the number of parallel readers or writers."""

    row_count: int
    byte_count: int
    stream_count: int


class ReadMeter:
    """Collect read metrics for one job. Use ``rows`` in place of the source, then call ``result``.

    Each task reports its partition's row count. Only the partition ID passes through Python, so
    the rows stay in the JVM and column pruning still applies.
    """

    def __init__(self, source: DataFrame):
        self._context = source.sparkSession.sparkContext
        self._reports = reports = self._context.accumulator(
            (), AddingAccumulatorParam(())
        )

        def count_partition_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            partition_id, row_count = None, 0
            for batch in batches:
                partition_id = batch[0].as_py()
                row_count = row_count + len(batch)
                yield batch.is_valid()
            if row_count:
                reports.add(((partition_id, row_count, TaskContext.get().stageId()),))

        self.rows = source.filter(
            arrow_udf(count_partition_rows, "boolean")(spark_partition_id())
        )

    def result(self) -> TransferMetrics:
        """Return the metrics of the completed job.

        If a partition was read more than once, only its latest row count is used. The byte count
        is the total input of the reading stages, including repeated reads.
        """
        row_counts = {
            partition_id: row_count
            for partition_id, row_count, _ in self._reports.value
        }
        jvm_context = self._context._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = {stage_id for _, _, stage_id in self._reports.value}
        status_store = jvm_context.statusStore()
        bytes_read = sum(
            status_store.lastStageAttempt(stage_id).inputBytes()
            for stage_id in stage_ids
        )
        return TransferMetrics(sum(row_counts.values()), bytes_read, len(row_counts))
