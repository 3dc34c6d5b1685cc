"""Read tables, views, queries, external files and warehouse metadata."""
