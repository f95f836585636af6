"""Domain constants: metric names, sleep stages and the keys that identify a reading."""

from datetime import UTC, datetime, timedelta

STEPS = "steps"
HEART_RATE = "heart_rate"
SLEEP = "sleep"
DEFAULT_METRICS = (STEPS, HEART_RATE, SLEEP)

# Maps the service's sleep codes, stored as a sleep point's value, to stage names.
SLEEP_STAGES = {
    1: "awake",
    2: "sleep",
    3: "out_of_bed",
    4: "light",
    5: "deep",
    6: "rem",
}
UNKNOWN_STAGE = "unknown"

DAILY_STEP_GOAL = 10_000

# Heart rates outside these ranges are treated as sensor errors.
SLEEPING_BPM_RANGE = (25, 130)
WAKING_BPM_RANGE = (25, 230)

# Heart rate and sleep data often reach the service two or three days after measurement. Anything later is overdue.
OVERDUE_AFTER = timedelta(days=3)

# No account has valid readings before this timestamp.
EARLIEST_RECORD_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# A series is identified by account and metric, and a point by its series and start time.
SERIES_KEY = ("subject_id", "data_type")
POINT_KEY = (*SERIES_KEY, "start_time")

# The current version of a point is the one that sorts highest by these columns; nulls sort lowest.
VERSION_ORDER = ("extracted_at", "end_time", "value")
