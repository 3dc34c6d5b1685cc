"""Time-based and integer-range partitioning.

Partitions are identified by number. Each scheme is implemented twice: as a column expression that
assigns rows to partitions, and on scalar values for partition pruning before any files are listed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    format_string,
    lit,
    month,
    pmod,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stowage.catalog.types import find_field
from stowage.errors import InvalidOption
from stowage.functions import temporal
from stowage.functions.numeric import integer_divide
from stowage.options import WriteOptions

#: The Hive-style partition column that stores the partition number.
PARTITION_COLUMN = "_partition"
#: Pseudo columns of tables that are partitioned by ingestion time.
PARTITION_TIME = "_PARTITIONTIME"
PARTITION_DATE = "_PARTITIONDATE"
PSEUDO_COLUMN_TYPES = {PARTITION_TIME: TimestampType(), PARTITION_DATE: DateType()}

#: Optional pseudo column for any partitioned table: the lower bound of the row's partition.
PARTITION_START = "_PARTITIONSTART"

NULL_PARTITION_ID = "__NULL__"
NULL_BUCKET = -1
OUT_OF_RANGE_BUCKET = 0

# Maps each period to its NumPy datetime unit and partition ID format.
_PERIODS = {
    "HOUR": ("h", "YYYYMMDDHH"),
    "DAY": ("D", "YYYYMMDD"),
    "MONTH": ("M", "YYYYMM"),
    "YEAR": ("Y", "YYYY"),
}


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by UTC period of ``field``, or of the ingestion time if ``field`` is None.

    Periods are numbered from the Unix epoch. Rows with a null time go to partition ``None``.
    """

    field: str | None
    period: str = "DAY"

    @property
    def pseudo_columns(self) -> dict[str, Column]:
        """The columns derived from the partition number at read time."""
        if self.field is not None:
            return {}
        columns = {PARTITION_TIME: self.first_value(col(PARTITION_COLUMN))}
        if self.period == "DAY":
            columns[PARTITION_DATE] = date_from_unix_date(PARTITION_COLUMN)
        return columns

    def number(self, value: Column, value_type: DataType) -> Column:
        return temporal.period_number(value, value_type, self.period)

    def first_value(self, partition: Column) -> Column:
        return temporal.period_start(partition, self.period)

    def partition_id(self, partition: Column) -> Column:
        """Format a partition number as a partition ID, such as 20240105."""
        start_date = temporal.period_start_date(partition, self.period)
        parts = (
            year(start_date),
            month(start_date),
            dayofmonth(start_date),
            pmod(partition, lit(24)),
        )
        id_length = len(_PERIODS[self.period][1])
        id_format = "%04d" + "%02d" * (id_length // 2 - 2)
        return when(partition.isNull(), NULL_PARTITION_ID).otherwise(
            format_string(id_format, *parts)
        )

    def number_named(self, partition_id: str) -> int:
        """Parse a partition ID into its partition number."""
        unit, id_format = _PERIODS[self.period]
        error_message = f"{partition_id!r} does not name a partition of type {self.period}: use {id_format}"
        if not re.fullmatch(rf"[0-9]{{{len(id_format)}}}", partition_id):
            raise InvalidOption(error_message)
        iso_time = f"{partition_id[:4]}-{partition_id[4:6]}-{partition_id[6:8]}T{partition_id[8:]}"
        try:
            return int(np.datetime64(iso_time.rstrip("-T"), unit).astype(np.int64))
        except ValueError as error:
            raise InvalidOption(error_message) from error

    def number_at(self, epoch_micros: int) -> int:
        unit = _PERIODS[self.period][0]
        return int(
            np.datetime64(epoch_micros, "us")
            .astype(f"datetime64[{unit}]")
            .astype(np.int64)
        )

    def holding(self, partitions: set, low: int | None, high: int | None) -> set:
        """Return the partitions overlapping ``[low, high]``, given in epoch microseconds."""
        first = -np.inf if low is None else self.number_at(low)
        last = np.inf if high is None else self.number_at(high)
        return _filter_between(partitions, first, last)

    def holding_null(self, partitions: set) -> set:
        return partitions & {None}


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning of ``[start, end)`` into integer buckets of width ``interval``, numbered from 1.

    Out-of-range values go to bucket 0, and nulls go to bucket -1.
    """

    field: str
    start: int
    end: int
    interval: int

    @property
    def pseudo_columns(self) -> dict[str, Column]:
        return {}

    def number(self, value: Column, value_type: DataType) -> Column:
        offset = value.cast("long") - self.start
        return (
            when(value.isNull(), NULL_BUCKET)
            .when((value < self.start) | (value >= self.end), OUT_OF_RANGE_BUCKET)
            .otherwise(integer_divide(offset, self.interval) + 1)
        )

    def first_value(self, partition: Column) -> Column:
        """Return the bucket's lower bound, or null for the null and out-of-range buckets."""
        return when(
            partition > OUT_OF_RANGE_BUCKET,
            (partition - 1) * self.interval + self.start,
        )

    def partition_id(self, partition: Column) -> Column:
        return partition.cast("string")

    def holding(self, partitions: set, low: int | None, high: int | None) -> set:
        """Return the partitions that may contain a value in ``[low, high]``."""
        clamped_low = self.start if low is None else max(low, self.start)
        clamped_high = self.end - 1 if high is None else min(high, self.end - 1)
        matches = (
            set()
            if (low, high) == (clamped_low, clamped_high)
            else partitions & {OUT_OF_RANGE_BUCKET}
        )
        if clamped_low <= clamped_high:
            first, last = (
                (v - self.start) // self.interval + 1
                for v in (clamped_low, clamped_high)
            )
            matches |= _filter_between(partitions, first, last)
        return matches

    def holding_null(self, partitions: set) -> set:
        return partitions & {NULL_BUCKET}


Partitioning = TimePartitioning | RangePartitioning


def _filter_between(partitions: set, first: float, last: float) -> set:
    if first == last:
        return partitions & {first}
    return {
        partition for partition in partitions - {None} if first <= partition <= last
    }


def parse_partitioning(
    options: WriteOptions, schema: StructType
) -> Partitioning | None:
    """Build the partitioning spec from ``options`` and validate it against ``schema``."""
    field = None
    if options.partition_field is not None:
        field = find_field(schema, options.partition_field)
        if field is None:
            raise InvalidOption(
                f"There is no column {options.partition_field} to partition by"
            )
    range_spec = (
        options.partition_range_start,
        options.partition_range_end,
        options.partition_range_interval,
    )
    if range_spec != (None, None, None):
        return _build_range_partitioning(field, *range_spec)
    if (
        field
        or options.partition_type
        or options.partition_expiration_ms
        or options.date_partition
    ):
        return _build_time_partitioning(field, options.partition_type or "DAY")
    return None


def _build_range_partitioning(
    field: StructField | None, start: int | None, end: int | None, interval: int | None
) -> RangePartitioning:
    if None in (field, start, end, interval):
        raise InvalidOption(
            "Range partitioning needs a field, a start, an end and an interval"
        )
    if not isinstance(field.dataType, IntegralType):
        raise InvalidOption(
            f"Range partitioning needs an integer column, and {field.name} is not"
        )
    if not 0 < end - start < 2**63:
        raise InvalidOption(
            "A partition range must end after its start, by less than 2^63"
        )
    return RangePartitioning(field.name, start, end, interval)


def _build_time_partitioning(
    field: StructField | None, period: str
) -> TimePartitioning:
    if field is None:
        return TimePartitioning(None, period)
    is_timestamp = isinstance(field.dataType, TimestampType | TimestampNTZType)
    if not is_timestamp and (period == "HOUR" or field.dataType != DateType()):
        type_name = field.dataType.simpleString()
        raise InvalidOption(
            f"The {type_name} column {field.name} cannot be partitioned by {period}"
        )
    return TimePartitioning(field.name, period)
