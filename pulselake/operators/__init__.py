"""Reusable DataFrame transformations. None of them processes all of an account's points in a single task."""
