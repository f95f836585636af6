"""Transformations that build the dashboard tables from current points, such as the staging table."""
