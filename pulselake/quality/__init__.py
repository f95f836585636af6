"""Data quality checks. Failures are returned as result rows rather than raised, so one never masks another."""
