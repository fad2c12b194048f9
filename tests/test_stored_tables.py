"""The tables that the jobs keep under a named folder, read back."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerloom.plans import  reports


def test_daily_reports_stay(spark, small, tmp_path):
    root = str(tmp_path)
    days = [r["day"] for r in reports.daily_load_health(spark, small).orderBy(F.desc("day")).limit(2).collect()]
    for day in [*days, days[0]]:
        reports.daily_etl_report(spark, small, day, root)
    assert sorted(r["report_date"] for r in spark.read.parquet(f"{root}/daily_etl_report").collect()) == sorted(days)
