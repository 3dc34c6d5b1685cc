"""Table writes, merges and maintenance, and file exports."""
