"""Data ingestion: run requests, API extraction, JSON landing zones, catalogs, lookup tables and archives."""
