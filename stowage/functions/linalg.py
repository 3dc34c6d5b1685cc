"""Build and unpack Spark ML vectors and matrices without leaving the JVM."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType, UserDefinedType

from stowage.functions.columns import evaluate_once
from stowage.functions.numeric import integer_divide

# Type tags that Spark ML's UDTs use to distinguish sparse from dense storage.
_SPARSE, _DENSE = 0, 1


def dense_vector(values: Column) -> Column:
    return array_to_vector(values)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length ``size`` from ``values`` and ascending ``indices``."""
    return _build_udt(
        VectorUDT(), type=lit(_SPARSE), size=size, indices=indices, values=values
    )


def dense_row_matrix(values: Column) -> Column:
    """Build a single-row dense matrix."""
    return _row_matrix(F.size(values), type=lit(_DENSE), values=values)


def sparse_row_matrix(size: Column, indices: Column, values: Column) -> Column:
    """Build a single-row sparse matrix from ``values`` and ascending column ``indices``."""
    row_ptrs = array(lit(0), F.size(values))
    return _row_matrix(
        size, type=lit(_SPARSE), colPtrs=row_ptrs, rowIndices=indices, values=values
    )


def is_sparse(value: Column) -> Column:
    """Check whether a vector or matrix uses sparse storage."""
    return unwrap_udt(value)["type"] == _SPARSE


def stored_count(value: Column) -> Column:
    """Return the number of explicitly stored elements in a vector or matrix."""
    return array_size(unwrap_udt(value)["values"])


def vector_cells(vector: Column) -> Column:
    """Convert a vector to a dense array, including implicit zeros."""
    return when(vector.isNotNull(), vector_to_array(vector))


def matrix_cells(matrix: Column) -> Column:
    """Flatten a matrix to a dense array in row-major order, including implicit zeros."""
    fields = unwrap_udt(matrix)
    return when(fields["type"] == _DENSE, _dense_cells(fields)).otherwise(
        _sparse_cells(fields)
    )


# Matrices are stored in row-major order if transposed, and in column-major order otherwise.


def _dense_cells(fields: Column) -> Column:
    num_rows = fields["numRows"]
    num_cols = fields["numCols"]
    values = fields["values"]

    def get_cell(_: Column, flat_index: Column) -> Column:
        return values[
            flat_index % num_cols * num_rows + integer_divide(flat_index, num_cols)
        ]

    return when(fields["isTransposed"], values).otherwise(transform(values, get_cell))


def _sparse_cells(fields: Column) -> Column:
    num_cols = fields["numCols"]
    ptrs = fields["colPtrs"]

    def get_flat_indices(start: Column, major_idx: Column) -> Column:
        minor_indices = F.slice(
            fields["rowIndices"], start + 1, ptrs[major_idx + 1] - start
        )
        return when(
            fields["isTransposed"],
            transform(minor_indices, lambda i: major_idx * num_cols + i),
        ).otherwise(transform(minor_indices, lambda i: i * num_cols + major_idx))

    def fill_zeros(entries: Column) -> Column:
        def prepend_zeros(entry: Column, index: Column) -> Column:
            gap = entry["number"] - coalesce(
                get(entries, index - 1)["number"] + 1, lit(0)
            )
            return array_append(array_repeat(lit(0.0), gap), entry["value"])

        return flatten(transform(entries, prepend_zeros))

    indices = flatten(transform(F.slice(ptrs, 1, F.size(ptrs) - 1), get_flat_indices))
    entries = sort_array(
        arrays_zip(indices.alias("number"), fields["values"].alias("value"))
    )
    size = fields["numRows"] * num_cols
    padded = concat(evaluate_once(entries, fill_zeros), array_repeat(lit(0.0), size))
    return F.slice(padded, 1, size)


def _row_matrix(num_cols: Column, **fields: Column) -> Column:
    return _build_udt(
        MatrixUDT(), numRows=lit(1), numCols=num_cols, isTransposed=lit(True), **fields
    )


def _build_udt(data_type: UserDefinedType, **fields: Column) -> Column:
    # Spark cannot cast a struct to a UDT, but it can parse a UDT from JSON. Doubles round-trip
    # through JSON without losing precision.
    struct_col = struct(*(field.alias(name) for name, field in fields.items()))
    json_col = to_json(struct(struct_col.alias("value")))
    return from_json(json_col, StructType().add("value", data_type))["value"]
