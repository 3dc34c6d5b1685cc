"""Read and write options.

An option can be passed as ``views_enabled=True`` or, as in configuration files, ``viewsEnabled``
with a string value. Mapping entries can be set individually: ``namedParameters.corpus``.
Session-wide defaults come from Spark settings of the same name under ``spark.stowage.``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowage.errors import InvalidOption
from stowage.session import get_settings_with_prefix

SETTING_PREFIX = "spark.stowage."
OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"

Parsed = TypeVar("Parsed", bound="Options")
#: Validates a raw value and converts it to the option's type.
Converter = Callable[[Any], Any]


def _parse_bool(value: Any) -> bool:
    return _one_of("true", "false")(value) == "true"


def _one_of(*choices: str) -> Converter:
    def convert(value: Any) -> str:
        for choice in choices:
            if choice.lower() == str(value).lower():
                return choice
        raise ValueError(f"expected one of {', '.join(choices)}")

    return convert


def _at_least(minimum: int) -> Converter:
    def convert(value: Any) -> int:
        if int(value) < minimum:
            raise ValueError(f"expected at least {minimum}")
        return int(value)

    return convert


def _names(value: str | Sequence[str]) -> tuple[str, ...]:
    return tuple(
        name.strip() for name in (value.split(",") if isinstance(value, str) else value)
    )


def _parse_positional(value: Mapping | Sequence) -> dict:
    return (
        dict(value) if isinstance(value, Mapping) else dict(enumerate(value, start=1))
    )


def _require_single_column(value: DataFrame) -> DataFrame:
    if not isinstance(value, DataFrame) or len(value.columns) != 1:
        raise ValueError("expected a DataFrame with exactly one column")
    return value


def _option(converter: Converter | None = None, default: Any = None) -> Any:
    return field(default=default, metadata={"convert": converter})


def _mapping_option(converter: Converter = dict) -> Any:
    return field(default_factory=dict, metadata={"convert": converter, "mapping": True})


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


@dataclass(frozen=True)
class Options:
    """Options shared by reads and writes."""

    #: Defaults for table names that are not fully qualified.
    project: str | None = _option()
    dataset: str | None = _option()
    #: Precision and scale for BIGNUMERIC columns declared without them.
    big_numeric_default_precision: int | None = _option(_at_least(1))
    big_numeric_default_scale: int | None = _option(_at_least(0))

    @classmethod
    def parse(
        cls: type[Parsed], spark: SparkSession, raw_options: Mapping[str, Any]
    ) -> Parsed:
        """Validate and convert ``raw_options``, falling back to the session defaults."""
        known_options = {_normalize_name(option.name): option for option in fields(cls)}
        defaults = [
            (key, value)
            for key, value in _get_session_options(spark).items()
            if _normalize_name(key.partition(".")[0]) in known_options
        ]
        values: dict[str, Any] = {}
        for key, value in [*defaults, *raw_options.items()]:
            name, dot, entry_key = key.partition(".")
            option = known_options.get(_normalize_name(name))
            if option is None or (dot and "mapping" not in option.metadata):
                raise InvalidOption(f"Unknown option {key}")
            if value is None:
                continue
            value = {entry_key: value} if dot else value
            try:
                value = (
                    converter(value)
                    if (converter := option.metadata["convert"])
                    else value
                )
            except (TypeError, ValueError) as error:
                raise InvalidOption(
                    f"Option {key} cannot be {value!r}: {error}"
                ) from error
            if "mapping" in option.metadata:
                value = values.get(option.name, {}) | value
            values[option.name] = value
        return cls(**values)


def _get_session_options(spark: SparkSession) -> dict[str, str]:
    overwrite_mode = {"partitionOverwriteMode": spark.conf.get(OVERWRITE_MODE_SETTING)}
    # A warehouse reads its project and dataset from the session only once, when it is opened.
    return (
        overwrite_mode
        | get_settings_with_prefix(spark, SETTING_PREFIX)
        | dict(project=None, dataset=None)
    )


@dataclass(frozen=True)
class ReadOptions(Options):
    """Options for :meth:`stowage.Warehouse.read`."""

    #: SQL query to read instead of a table, and its ``TYPE:value`` parameters.
    query: str | None = _option()
    named_parameters: Mapping[str, str] = _mapping_option()
    positional_parameters: Mapping[int | str, str] = _mapping_option(_parse_positional)
    #: Views and queries can be arbitrarily expensive, so they are disabled by default.
    views_enabled: bool = _option(_parse_bool, False)
    #: TTL for cached query results. Set to 0 to disable caching.
    cache_expiration_time_in_minutes: int = _option(_at_least(0), 15)
    #: Row predicate. Pruned partitions are neither listed nor read.
    filter: str | Column | None = _option()
    #: Read only the partitions that the values of this single-column DataFrame fall into.
    partitions_of: DataFrame | None = _option(_require_single_column)
    #: Semi-join with this single-column DataFrame on the column of the same name. Its values are
    #: used to prune partitions and skip clustered row groups, regardless of how many there are.
    matching: DataFrame | None = _option(_require_single_column)
    #: Add ``_PARTITIONSTART``, which enables partition pruning in downstream filters and joins.
    with_partition_start: bool = _option(_parse_bool, False)
    #: Output schema, with fields matched by name at every nesting level.
    schema: StructType | str | Sequence[Mapping] | None = _option()
    allow_map_type_conversion: bool = _option(_parse_bool, True)
    #: Time travel: read the table as of this time, in epoch milliseconds.
    snapshot_time_millis: int | None = _option(int)
    #: Reference time for partition expiration. Defaults to the snapshot time if set, otherwise now.
    present_time_millis: int | None = _option(int)
    preferred_min_parallelism: int | None = _option(_at_least(1))
    max_parallelism: int | None = _option(_at_least(1))

    @property
    def restricts_rows(self) -> bool:
        return any(
            option is not None
            for option in (self.filter, self.partitions_of, self.matching)
        )


@dataclass(frozen=True)
class WriteOptions(Options):
    """Options for :meth:`stowage.Warehouse.write`."""

    mode: str = _option(
        _one_of("append", "overwrite", "ignore", "error", "errorifexists"), "error"
    )
    create_disposition: str = _option(
        _one_of("CREATE_IF_NEEDED", "CREATE_NEVER"), "CREATE_IF_NEEDED"
    )
    #: STATIC overwrites the whole table, DYNAMIC only the partitions present in the source.
    partition_overwrite_mode: str = _option(_one_of("STATIC", "DYNAMIC"), "STATIC")
    #: Write to a single time partition: YYYYMMDDHH, YYYYMMDD, YYYYMM or YYYY.
    date_partition: str | None = _option(str)

    #: The layout of a new table. A type without a field partitions by ingestion time.
    partition_field: str | None = _option()
    partition_type: str | None = _option(_one_of("HOUR", "DAY", "MONTH", "YEAR"))
    partition_range_start: int | None = _option(int)
    partition_range_end: int | None = _option(int)
    partition_range_interval: int | None = _option(_at_least(1))
    clustered_fields: tuple[str, ...] = _option(_names, ())

    #: Table properties that any write can update.
    partition_expiration_ms: int | None = _option(_at_least(1))
    partition_require_filter: bool | None = _option(_parse_bool)
    description: str | None = _option(str)
    labels: Mapping[str, str] = _mapping_option()
    #: Labels recorded on this commit only, to identify it in the table history.
    job_labels: Mapping[str, str] = _mapping_option()

    allow_field_addition: bool = _option(_parse_bool, False)
    allow_field_relaxation: bool = _option(_parse_bool, False)
    #: If disabled, array fields accept scalars, and scalar fields accept arrays of length 0 or 1.
    enable_mode_check_for_schema_fields: bool = _option(_parse_bool, True)

    #: An indirect write stages its rows as files and then loads them.
    write_method: str = _option(_one_of("direct", "indirect"), "direct")
    intermediate_format: str = _option(_one_of("parquet", "orc", "avro"), "parquet")
    temporary_staging_folder: str | None = _option()
    persistent_staging_folder: str | None = _option()
    #: Let append tasks publish files directly. Faster, but retries may produce duplicate rows.
    write_at_least_once: bool = _option(_parse_bool, False)


@dataclass(frozen=True)
class StreamOptions(WriteOptions):
    """Options for :meth:`stowage.Warehouse.sink`."""

    #: Compact the table's small directories every N micro-batches. Set to 0 to disable compaction.
    compact_every: int = _option(_at_least(0), 100)
    #: State partition count ``catch_up`` uses for a new checkpoint, overriding the session setting.
    state_partitions: int | None = _option(_at_least(1))
