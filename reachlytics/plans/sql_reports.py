"""The analyses published as session views, with the three report queries in Spark SQL.

The six views are the DataFrame analyses registered under their names, so a
SQL user queries exactly what the jobs compute; the reports are plain Spark
SQL over those views with the period bounds as literals (a view cannot refer
to session variables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.dates import DEFAULT_AS_OF, period_bounds
from ..operators.campaigns import campaign_performance, monthly_trends
from ..operators.clients import client_engagement, client_segments
from ..operators.frequency import contact_frequency, contact_outcomes, frequency_impact, optimal_frequency
from ..operators.period import analysis_window
from ..sources.sinks import register_views
from .report import DEFAULT_TITLE, default_generated_at

# View names under which the analyses are published.
VIEW_NAMES = (
    "contact_frequency",
    "campaign_performance",
    "frequency_impact",
    "client_engagement",
    "optimal_frequency",
    "monthly_trends",
)

EXECUTIVE_SUMMARY_SQL = """
SELECT '{title}' AS report_title,
       TIMESTAMP '{generated_at}' AS generated_at,
       COUNT(DISTINCT tactic_id) AS total_deployments,
       COUNT(DISTINCT client_id) AS unique_clients,
       COUNT(DISTINCT campaign_id) AS total_campaigns,
       CAST(ROUND(try_divide(100.0 * SUM(response_flag), COUNT(response_flag)), 2) AS DOUBLE) AS overall_response_rate,
       CAST(ROUND(try_divide(100.0 * SUM(conversion_flag), COUNT(conversion_flag)), 2) AS DOUBLE) AS overall_conversion_rate,
       CAST(SUM(CAST(revenue AS DECIMAL(24,8))) AS DOUBLE) AS total_revenue,
       COUNT(*) AS total_rows
FROM deployments
WHERE deployment_date BETWEEN DATE '{start}' AND DATE '{end}'
"""

TOP_CAMPAIGNS_SQL = """
SELECT 'Top 10 Campaigns by Conversion Rate' AS report_section,
       campaign_id, campaign_name, channel, offer_type,
       total_deployments, unique_clients, response_rate, conversion_rate, total_revenue
FROM campaign_performance
WHERE total_deployments >= 1000
ORDER BY conversion_rate DESC NULLS LAST, campaign_id NULLS FIRST, campaign_name NULLS FIRST,
         channel NULLS FIRST, offer_type NULLS FIRST
LIMIT 10
"""

BEST_FREQUENCY_SQL = """
SELECT 'Optimal Contact Frequency by Channel' AS report_section,
       channel, contacts_last_30d AS optimal_contacts_per_30d,
       response_rate, conversion_rate, avg_revenue, sample_size
FROM optimal_frequency
WHERE revenue_rank = 1
ORDER BY channel NULLS FIRST, optimal_contacts_per_30d
"""


def publish_views(log: DataFrame, as_of=DEFAULT_AS_OF) -> None:
    """Register the log as ``deployments`` and the six analyses as session views."""
    dep = analysis_window(log, as_of)
    outcomes = contact_outcomes(dep)
    register_views(
        {
            "deployments": log,
            "contact_frequency": contact_frequency(dep),
            "campaign_performance": campaign_performance(dep),
            "frequency_impact": frequency_impact(outcomes),
            "client_engagement": client_segments(client_engagement(dep, as_of)),
            "optimal_frequency": optimal_frequency(outcomes),
            "monthly_trends": monthly_trends(dep),
        }
    )


def campaign_sql_reports(log: DataFrame, as_of=DEFAULT_AS_OF, title: str = DEFAULT_TITLE, generated_at=None) -> dict[str, DataFrame]:
    """Publish the views and run the three report queries; returns them by name."""
    spark = log.sparkSession
    publish_views(log, as_of)
    start, end = period_bounds(as_of)
    ts = generated_at or default_generated_at(as_of)
    summary = EXECUTIVE_SUMMARY_SQL.format(title=title.replace("'", "''"), generated_at=str(ts), start=start, end=end)
    return {
        "executive_summary": spark.sql(summary),
        "top_campaigns": spark.sql(TOP_CAMPAIGNS_SQL),
        "best_frequency": spark.sql(BEST_FREQUENCY_SQL),
    }
