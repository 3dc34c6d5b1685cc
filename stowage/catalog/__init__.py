"""Table catalog: names, column types, partitioning and versions."""
