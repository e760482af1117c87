"""The whole dashboard run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicops.plans import content, platform, social
from civicops.session import run_dir
from civicops.sources.tables import write_reports

REPORTS = {
    "content_activity_summary": content.content_activity_summary,
    "message_failure_summary": platform.message_failure_summary,
    "report_recency": social.report_recency,
    "post_daily_trend": content.post_daily_trend,
    "comment_daily_trend": content.comment_daily_trend,
}


def dashboard_report_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compute every dashboard report and replace its table under ``out_dir``; returns the rows written per report."""
    reports = {name: report(spark, base) for name, report in REPORTS.items()}
    return write_reports(spark, reports, out_dir or run_dir(spark, "dashboard-reports"))
