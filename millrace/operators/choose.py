"""One row per key by an explicit preference order.

Implemented as the least row of each key, its preferred columns put first, rather
than a ranking window: the aggregate combines map-side, so a key holding a large
share of the rows never lands whole in one task. Columns that are compared as they
stand are read back from the comparison, so the shuffle carries them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import ntz_micros

_ROW = "_mr_row"


def pick_one(df: DataFrame, keys: Sequence[str], prefer: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``prefer``.

    ``prefer`` lists ``(column, descending)``. Nulls always rank last, so a
    null amount loses to any amount whichever the direction. Descending order
    is supported for numeric and timestamp columns. Rows that ``prefer`` leaves
    equal are compared by their other columns in turn, so these can't be maps.
    """
    parts, place = [], {}
    for i, (name, descending) in enumerate(prefer):
        c = F.col(name)
        parts.append(c.isNull().alias(f"null{i}"))
        if descending:
            dtype = df.schema[name].dataType.simpleString()
            if dtype == "timestamp_ntz":
                c = -ntz_micros(c)
            elif dtype.startswith("timestamp"):
                c = -F.unix_micros(c)
            elif dtype in ("tinyint", "smallint", "int"):
                c = -c.cast("long")
            elif dtype in ("float", "double"):
                c = -c.cast("double")
            else:
                c = -c.cast("decimal(38,0)")
        else:
            place[name] = f"rank{i}"
        parts.append(c.alias(f"rank{i}"))
    for i, name in enumerate(c for c in df.columns if c not in keys and c not in place):
        place[name] = f"other{i}"
        parts.append(F.col(name).alias(place[name]))
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias(_ROW))
    return best.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{place[c]}").alias(c) for c in df.columns])
