"""Trend models, forecasts and classifiers. Inputs hold the current version of each point, as in the staging table."""
