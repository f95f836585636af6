"""Local time conversion using each account's time zone name."""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "UTC"

# IANA names missing from the JVM's time zone database, mapped to equivalent zones.
_JVM_EQUIVALENTS = {"ROC": "Asia/Taipei", "Factory": "UTC"}


@functools.cache
def _get_iana_zone_names() -> str:
    # Some systems include a "localtime" link to the host's zone in the time zone database.
    return " ".join(sorted(zoneinfo.available_timezones() - {"localtime"}))


def zone_or_default(name: Column) -> Column:
    """Return ``name`` if it is an exact IANA name, otherwise UTC. Spark itself also accepts ``PST`` or ``+02``."""
    is_iana_zone = F.array_contains(F.split(F.lit(_get_iana_zone_names()), " "), name)
    return F.when(is_iana_zone, name).otherwise(DEFAULT_ZONE)


def to_local_time(timestamp: Column | str, zone: Column) -> Column:
    """Shift ``timestamp`` so that its UTC date and hour match the wall-clock time in ``zone``."""
    jvm_zone = zone
    for name, equivalent in _JVM_EQUIVALENTS.items():
        jvm_zone = F.when(zone == name, equivalent).otherwise(jvm_zone)
    return F.from_utc_timestamp(timestamp, jvm_zone)
