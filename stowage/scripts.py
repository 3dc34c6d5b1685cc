"""Execution of SQL scripts against a warehouse's tables.

Spark's parser splits a script into statements and parses each into a logical plan. Each statement is
dispatched to the warehouse API, so it is validated, committed and recorded like any other call.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import TYPE_CHECKING, Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, NullType, NumericType, StructType

from stowage.catalog.table import ExternalFiles
from stowage.catalog.types import find_field
from stowage.errors import InvalidOption, OperationNotAllowed, NotFound, SchemaMismatch
from stowage.functions.columns import top_level
from stowage.plans.inspection import (
    Statement,
    items,
    parse_statements,
    extract_trailing_query,
)
from stowage.sources.parameters import substitute_parameters

if TYPE_CHECKING:
    from stowage.warehouse import Warehouse

# Maps each supported PARTITIONED BY transform to its time granularity.
_TRANSFORM_GRANULARITIES = {
    "identity": "DAY",
    "hours": "HOUR",
    "days": "DAY",
    "months": "MONTH",
    "years": "YEAR",
}


def run_script(
    warehouse: Warehouse,
    script: str,
    values: Mapping[str, str],
    options: Mapping[str, Any],
) -> None:
    """Run the statements in order. Nothing runs unless all of them parse and are of a supported type."""
    runner = _ScriptRunner(warehouse, options)
    handlers = {
        "CreateNamespace": runner.create_namespace,
        "DropNamespace": runner.drop_namespace,
        "CreateTable": runner.create_table,
        "CreateTableAsSelect": runner.create_table_as_select,
        "CreateView": runner.create_view,
        "InsertIntoStatement": runner.insert,
        "DropTable": runner.drop,
        "DropView": runner.drop,
    }
    statements = parse_statements(
        warehouse.spark, substitute_parameters(script, values)
    )
    for statement in statements:
        if statement.plan.nodeName() not in handlers:
            raise OperationNotAllowed(
                f"A script can CREATE, INSERT and DROP, but not run: {statement.text}"
            )
    for statement in statements:
        handlers[statement.plan.nodeName()](statement)


class _ScriptRunner:
    def __init__(self, warehouse: Warehouse, options: Mapping[str, Any]):
        self._warehouse = warehouse
        self._catalog = warehouse.catalog
        self._options = dict(options)

    def create_namespace(self, statement: Statement) -> None:
        plan = statement.plan
        name = plan.name().multipartIdentifier().mkString(".")
        if not (plan.ifNotExists() and self._catalog.has_namespace(name)):
            self._catalog.create_namespace(
                name, _option_to_python(plan.properties().get("comment"))
            )

    def drop_namespace(self, statement: Statement) -> None:
        plan = statement.plan
        name = plan.namespace().multipartIdentifier().mkString(".")
        if not plan.ifExists() or self._catalog.has_namespace(name):
            self._catalog.drop_namespace(name, plan.cascade())

    def create_table(self, statement: Statement) -> None:
        """Create an alias (``table`` option), an external table (LOCATION) or a managed table."""
        plan = statement.plan
        name = _name(statement.plan.name())
        if plan.ignoreIfExists() and self._warehouse.exists(name):
            return
        schema = StructType.fromJson(json.loads(plan.tableSchema().json()))
        explicit_options = _get_explicit_options(plan)
        if target := explicit_options.get("table"):
            self._warehouse.create_alias(name, target)
        elif location := _option_to_python(plan.tableSpec().location()):
            file_format = _option_to_python(plan.tableSpec().provider()) or "parquet"
            files = ExternalFiles(location, file_format, explicit_options)
            self._warehouse.create_external_table(name, files, schema or None)
        else:
            self._warehouse.create_table(
                name, schema, **self._options | _parse_create_table_options(plan)
            )

    def create_table_as_select(self, statement: Statement) -> None:
        plan = statement.plan
        if plan.tableSpec().location().isDefined():
            raise OperationNotAllowed(
                f"The warehouse chooses where a new table lies: {statement.text}"
            )
        mode = "ignore" if plan.ignoreIfExists() else "error"
        options = self._options | _parse_create_table_options(plan)
        self._warehouse.write(
            self._rows(statement), _name(plan.name()), mode, **options
        )

    def create_view(self, statement: Statement) -> None:
        plan = statement.plan
        name = _name(statement.plan.child())
        if plan.replace() or plan.userSpecifiedColumns().nonEmpty():
            raise OperationNotAllowed(
                f"A view takes neither OR REPLACE nor a column list: {statement.text}"
            )
        if not (plan.allowExisting() and self._warehouse.exists(name)):
            self._warehouse.create_view(name, plan.originalText().get())

    def insert(self, statement: Statement) -> None:
        """Run an INSERT, matching columns by position unless BY NAME is specified."""
        plan, df = statement.plan, self._rows(statement)
        if plan.partitionSpec().nonEmpty():
            raise OperationNotAllowed(
                f"Rows find their partition by their values: {statement.text}"
            )
        name = plan.table().multipartIdentifier().mkString(".")
        schema = self._warehouse.table(name).schema
        if not plan.byName():
            df = _rename_columns(df, items(plan.userSpecifiedCols()) or schema.names)
        is_inline_table = (
            re.search("InlineTable|LocalRelation", plan.query().nodeName()) is not None
        )
        df = _with_typed_literals(df, schema, is_inline_table)
        mode = "overwrite" if plan.overwrite() else "append"
        self._warehouse.write(df, name, mode, **self._options)

    def drop(self, statement: Statement) -> None:
        name = _name(statement.plan.child())
        if not self._warehouse.drop(name) and not statement.plan.ifExists():
            raise NotFound(f"Table {name} was not found")

    def _rows(self, statement: Statement) -> DataFrame:
        return self._warehouse.sql(
            extract_trailing_query(self._warehouse.spark, statement)
        )


def _parse_create_table_options(plan: JavaObject) -> dict[str, Any]:
    """Translate the clauses of a CREATE TABLE into the equivalent write options."""
    spec = plan.tableSpec()
    options = {
        "description": _option_to_python(spec.comment()),
        "labels": {pair._1(): pair._2() for pair in items(spec.properties().toSeq())},
    }
    for transform in items(plan.partitioning()):
        columns = [".".join(column.fieldNames()) for column in transform.references()]
        if transform.name() == "cluster_by":
            options["clustered_fields"] = columns
        elif (
            transform.name() in _TRANSFORM_GRANULARITIES
            and "partition_field" not in options
        ):
            options |= {
                "partition_field": columns[0],
                "partition_type": _TRANSFORM_GRANULARITIES[transform.name()],
            }
        else:
            raise InvalidOption(
                "PARTITIONED BY takes one time column, alone or in days() and such"
            )
    return options | _get_explicit_options(plan)


def _get_explicit_options(plan: JavaObject) -> dict[str, str]:
    pairs = items(plan.tableSpec().optionExpression().options())
    return {pair._1(): pair._2().toString() for pair in pairs}


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    if len(df.columns) > len(names):
        raise SchemaMismatch(
            (df.columns[len(names)],), "has no column to be inserted into"
        )
    if len(df.columns) < len(names):
        raise SchemaMismatch((names[len(df.columns)],), "gets no value from the insert")
    return df.toDF(*names)


def _with_typed_literals(
    df: DataFrame, schema: StructType, is_inline_table: bool
) -> DataFrame:
    """Cast untyped NULLs to the target column's type, and numbers in VALUES if that type is double."""
    for source_field in df.schema:
        target_type = (find_field(schema, source_field.name) or source_field).dataType
        is_numeric_literal = is_inline_table and isinstance(
            source_field.dataType, NumericType
        )
        if (
            source_field.dataType == NullType()
            or is_numeric_literal
            and target_type == DoubleType()
        ):
            df = df.withColumn(
                source_field.name,
                top_level(source_field.name).cast(target_type.simpleString()),
            )
    return df


def _name(identifier: JavaObject) -> str:
    return identifier.nameParts().mkString(".")


def _option_to_python(option: JavaObject) -> Any:
    return option.get() if option.isDefined() else None
