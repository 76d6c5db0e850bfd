"""Zone-free timestamp helpers.

Tables here hold ``timestamp_ntz`` values: wall-clock times with no zone.
Converting them through an instant (``timestamp``) would involve the session
time zone and shift or merge times around daylight-saving changes, so these
helpers work on the values' own fields and on text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the clock fields of ``value``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_micros(col) -> Column:
    """Microseconds from 1970-01-01 00:00 of a zone-free (``timestamp_ntz``) value.

    Built from the value's own date and clock fields, so no session time zone
    takes part: casting to an instant would shift or merge wall-clock times
    around daylight-saving changes.
    """
    c = _c(col)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def hour_start(col) -> Column:
    """The full hour at or before a zone-free value, by its own clock fields."""
    c = _c(col)
    text = F.concat_ws(" ", F.to_date(c).cast("string"), F.format_string("%02d:00:00", F.hour(c)))
    return F.when(c.isNotNull(), text.cast("timestamp_ntz"))
