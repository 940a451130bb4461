"""How long events take from the device to the stored table.

The delay of an event is ``ingested_at`` minus ``event_ts``. Counting events
per event date and delay class shows how late rows arrive, which sizes the
watermark of the streaming jobs and the days a daily report must reopen. A
negative delay means the device clock ran ahead of the collector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delay classes as (name, lowest delay in seconds, delay in seconds it stays below);
# None leaves a side open. The classes cover every delay exactly once.
DELAY_CLASSES = (
    ("early", None, 0),
    ("under_1m", 0, 60),
    ("1m_to_1h", 60, 3600),
    ("1h_to_1d", 3600, 86400),
    ("1d_to_7d", 86400, 604800),
    ("over_7d", 604800, None),
)


def delay_micros(ingested: str = "ingested_at", event_time: str = "event_ts"):
    """Microseconds from the event's device time to its ingestion."""
    return F.timestamp_diff("MICROSECOND", F.col(event_time), F.col(ingested))


def delay_profile(ev: DataFrame, day: str = "event_date", classes=DELAY_CLASSES) -> DataFrame:
    """``(event_date, delay_class, lower_seconds, upper_seconds, events)`` for every date present and class.

    Classes without events give 0. One aggregate by date with one conditional
    count per class; partial counts are combined inside each task, so a date
    holding most rows costs no more than any other.
    """
    d = delay_micros()

    def inside(lo, hi):
        c = F.lit(True)
        if lo is not None:
            c = c & (d >= F.lit(lo * 1_000_000))
        if hi is not None:
            c = c & (d < F.lit(hi * 1_000_000))
        return c

    per_day = ev.groupBy(day).agg(*[F.count_if(inside(lo, hi)).alias(f"_c{i}")
                                    for i, (_, lo, hi) in enumerate(classes)])
    entries = [F.struct(F.lit(name).alias("delay_class"),
                        F.lit(lo).cast("long").alias("lower_seconds"),
                        F.lit(hi).cast("long").alias("upper_seconds"),
                        F.col(f"_c{i}").cast("long").alias("events"))
               for i, (name, lo, hi) in enumerate(classes)]
    return per_day.select(day, F.inline(F.array(*entries)))
