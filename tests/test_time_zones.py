"""UTC days and hours must not depend on the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.functions.frames import utc_day, utc_hour_start


def test_utc_day_and_hour_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = (
            spark.sql("SELECT timestamp'2026-03-02 23:50:00 UTC' AS t")
            .select(utc_day(F.col("t")).alias("d"), F.unix_seconds(utc_hour_start(F.col("t"))).alias("h"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == datetime.date(2026, 3, 2)
    assert row.h == int(datetime.datetime(2026, 3, 2, 23, 0, tzinfo=datetime.timezone.utc).timestamp())
