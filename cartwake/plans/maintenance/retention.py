"""Retention and archival for the event table."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.clock import epoch_micros, timestamp_literal
from cartwake.sources.periods import Period
from cartwake.sources.tables import LogTable

RETENTION = timedelta(days=7)


def archive_expired(
    spark: SparkSession,
    live: LogTable,
    archive: LogTable,
    now: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Move events older than `now - retention` to the archive.

    Events are deleted from the live table only after they are archived, and already archived events
    are not appended again. Rerunning after an interruption neither loses nor duplicates events.
    """
    cutoff_micros = epoch_micros(now - retention)
    is_expired = F.col("event_ts") < timestamp_literal(cutoff_micros)

    def archive_and_drop_expired(events: DataFrame) -> DataFrame:
        expired = events.filter(is_expired)
        archived = archive.read(spark, Period.around(expired, "event_ts"))
        unarchived = expired.join(archived, ["event_id", "event_ts"], "left_anti")
        archive.append(unarchived, f"expired-{uuid4().hex}", regroup=True)
        return events.filter(~is_expired)

    expired_period = Period(end=cutoff_micros - 1)
    if not live.read(spark, expired_period).isEmpty():
        live.rewrite(spark, expired_period, archive_and_drop_expired)
