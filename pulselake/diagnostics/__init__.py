"""Jobs that diagnose missing, late or duplicate data and day-over-day changes."""
