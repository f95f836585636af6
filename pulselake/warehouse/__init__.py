"""Warehouse tables, stored as plain day-partitioned Parquet directories, and their write operations."""
