"""Per-task read and write metrics for a Spark action, parsed from the session's event log."""

import json
from collections import defaultdict
from pathlib import Path


def measure_rows_per_task(
    spark, action, metric_group="Shuffle Read Metrics", metric_name="Total Records Read"
):
    """Run ``action`` and return per-task row counts grouped by stage. Defaults to shuffle records read."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_flushed_log_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = get_flushed_log_size()
    action()
    counts_by_stage = defaultdict(list)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file.read(get_flushed_log_size() - start_offset).splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                counts_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"][metric_group][metric_name]
                )
    return counts_by_stage.values()
