"""Spark query plan inspection: size estimates, lineage, partitions and metrics."""
