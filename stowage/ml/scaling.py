"""Min-max scaling of feature vectors to the range [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, try_divide

from stowage.functions.linalg import dense_vector
from stowage.functions.numeric import difference_as_double


def with_scaled_vector(
    df: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a min-max scaled vector of ``feature_cols`` as ``output_col``, dropping incomplete rows.

    A constant feature scales to 0.5. Integers are shifted before being cast to double, so large
    values that are close together remain distinct.
    """
    complete_df = df.dropna(subset=list(feature_cols))
    feature_bounds = complete_df.agg(
        *(array(F.min(f), F.max(f)) for f in feature_cols)
    ).first()
    scaled_features = []
    for feature, bounds in zip(feature_cols, feature_bounds):
        min_value, max_value = (
            lit(bound).cast(df.schema[feature].dataType) for bound in bounds
        )
        scaled_value = try_divide(
            difference_as_double(col(feature), min_value),
            difference_as_double(max_value, min_value),
        )
        scaled_features.append(coalesce(scaled_value, lit(0.5)))
    return complete_df.withColumn(output_col, dense_vector(array(*scaled_features)))
