"""Structured Streaming jobs that keep tables up to date as data arrives.

Devices can sync weeks late and points can be revised, so no job uses a watermark or drops late data.
State that grows with the number of points is stored in day-partitioned tables, and each batch reads only the
affected partitions. Batches are idempotent, so results do not depend on restarts or arrival order.
"""
