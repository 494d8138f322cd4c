"""As-of joins: each event with the last state known before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_A_PERIOD = 86_400


def with_last_before(events: DataFrame, states: DataFrame, key: str, at: str, columns: Sequence[str]) -> DataFrame:
    """``events`` plus ``columns`` of the last row of ``states`` with the same ``key`` and an earlier ``at``.

    ``at`` is a timestamp in both tables, and unique per key in ``states``. A state of the same moment
    is not earlier. Events without one keep NULLs; none are added or lost.

    Each key is dealt over its days, so that a busy one does not end up in a single task. What held at the
    end of earlier days is carried over in a small table of one row a key and day.
    """
    day = F.floor(F.unix_seconds(at) / SECONDS_A_PERIOD).alias("day")
    state = F.struct(at, *columns)
    known = states.select(key, at, day, state.alias("state"))
    both = (events.select(F.struct(*events.columns).alias("event"), key, at, day)
            .unionByName(known, allowMissingColumns=True))
    last = F.max_by("state", F.when(F.col("state").isNotNull(), F.col(at)))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "day").agg(last.alias("last"))
               .select(key, "day", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    # Events come before states of the same moment.
    inside = (Window.partitionBy(key, "day").orderBy(at, F.col("state").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("state", F.last("state", ignorenulls=True).over(inside)).where(F.col("event").isNotNull())
             .join(carried, [key, "day"]).withColumn("state", F.coalesce("state", "carried")))
    return found.select("event.*", *[F.col(f"state.{c}").alias(c) for c in columns])
