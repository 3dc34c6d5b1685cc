"""Feature engineering and model training on DataFrames."""
