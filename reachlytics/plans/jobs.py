"""Ready-to-run jobs over a data folder of stored tables.

Each function takes a session and the folder holding the Parquet tables
(``deployments.parquet``, ``offer_snapshots.parquet``, ...) plus the job's own
parameters with their usual defaults, and returns a DataFrame.  A job on the
contact log alone also takes the log itself in place of the folder, so it runs
on a CSV export (``read_deployments_csv``) or a catalog table
(``read_deployments_catalog``) just as well.  Jobs that write
tables put them in the session's shared job folder (see
``sources.workspace``) unless an output path is given.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, period_bounds, to_date
from ..operators import attribution as attr
from ..operators import audience as aud
from ..operators import campaigns as camp
from ..operators import clients as cli
from ..operators import effects as eff
from ..operators import frequency as fq
from ..operators import models as mdl
from ..operators import partitions as part
from ..operators import pressure as pr
from ..operators import quality as qual
from ..operators import reach as rch
from ..operators import restatement as rst
from ..operators import sketches as sk
from ..operators.feed import feed_rejects, parse_feed
from ..operators import offers as off
from ..operators.period import analysis_window as _window
from ..sources.tables import conform_deployments, read_deployments_table, read_partition as _read_partition, read_table, table_path
from ..sources.workspace import cut_lineage, job_dir, run_dir, store
from . import contact_counts as cnt
from . import erasure as era
from . import maintenance as mnt
from . import report as rep
from . import sql_reports as sqlrep

OLD_DATE = "2025-08-19"
NEW_DATE = "2025-08-20"


def _log(spark: SparkSession, data_dir: str | DataFrame) -> DataFrame:
    return conform_deployments(data_dir) if isinstance(data_dir, DataFrame) else read_deployments_table(spark, data_dir)


def _period(spark: SparkSession, data_dir: str | DataFrame, as_of=DEFAULT_AS_OF, months: int = 18, days: int | None = None) -> DataFrame:
    return _window(_log(spark, data_dir), as_of, months, days)


def _state_dir(spark: SparkSession, data_dir: str | DataFrame, job: str) -> str:
    """One stored state per data folder, so runs over different data never mix."""
    if isinstance(data_dir, DataFrame):
        raise ValueError("name the folder that keeps the state of this log")
    return job_dir(spark, job, hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16])


# --- the trailing period and the stored log -------------------------------------------------


def analysis_window(spark, data_dir, as_of=DEFAULT_AS_OF, months=18):
    """Contact-log rows in the trailing ``months``-month period ending at ``as_of``."""
    return _period(spark, data_dir, as_of, months)


def analysis_window_days(spark, data_dir, as_of=DEFAULT_AS_OF, days=548):
    """Contact-log rows in the trailing ``days``-day period ending at ``as_of``."""
    return _period(spark, data_dir, as_of, days=days)


def read_deployments(spark, data_dir):
    """The stored contact log with the fixed schema and lower-case names."""
    return _log(spark, data_dir)


# --- contact frequency ------------------------------------------------------------------------


def contact_frequency(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Period contacts with gap, sequence number and rolling 30/60/90-day counts."""
    return fq.contact_frequency(_period(spark, data_dir, as_of))


def contact_frequency_ids(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contact-frequency features counting only contacts that carry a deployment id."""
    return fq.contact_frequency(_period(spark, data_dir, as_of), count="ids")


def contact_frequency_full_history(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Features over each client's whole history, reported for the period rows."""
    start, end = period_bounds(as_of)
    return fq.contact_frequency(_log(spark, data_dir), report_from=start, report_to=end)


def _outcomes(spark, data_dir, as_of=DEFAULT_AS_OF):
    return fq.contact_outcomes(_period(spark, data_dir, as_of), [30])


def frequency_impact(spark, data_dir, as_of=DEFAULT_AS_OF, min_sample=30):
    """Outcomes per 30-day contact count, for buckets of at least ``min_sample`` contacts."""
    return fq.frequency_impact(_outcomes(spark, data_dir, as_of), min_sample=min_sample)


def frequency_impact_all_buckets(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Outcomes per 30-day contact count for every bucket."""
    return frequency_impact(spark, data_dir, as_of, min_sample=0)


def optimal_frequency(spark, data_dir, as_of=DEFAULT_AS_OF, min_sample=100):
    """Outcomes, conversion lift and revenue rank per channel and 30-day contact count."""
    return fq.optimal_frequency(_outcomes(spark, data_dir, as_of), min_sample=min_sample)


def attach_outcomes(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Frequency features joined to the log's channel and outcomes on the deployment id."""
    dep = _period(spark, data_dir, as_of)
    return fq.attach_outcomes(fq.contact_counts(dep), dep)


def best_frequency(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Each channel's 30-day contact count with the highest average revenue, ties kept."""
    return fq.best_frequency(optimal_frequency(spark, data_dir, as_of))


def top_frequencies(spark, data_dir, as_of=DEFAULT_AS_OF, k=10):
    """The ``k`` channel and contact-count cells with the highest average revenue."""
    return fq.top_frequencies(optimal_frequency(spark, data_dir, as_of), k=k)


# --- campaigns ----------------------------------------------------------------------------------


def campaign_performance(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Funnel, revenue and days to act per campaign, channel and offer."""
    return camp.campaign_performance(_period(spark, data_dir, as_of))


def campaign_performance_unrounded(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Campaign performance counted by deployment ids, with unrounded percentages."""
    return camp.campaign_performance(_period(spark, data_dir, as_of), count="ids", rounded=False)


def monthly_trends(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly volume, rates, revenue and growth per channel."""
    return camp.monthly_trends(_period(spark, data_dir, as_of))


def monthly_trends_skip_null_flags(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly trends whose rates skip NULL flags."""
    return camp.monthly_trends(_period(spark, data_dir, as_of), skip_null_flags=True)


def monthly_campaign_growth(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly volume, rates, revenue and growth per campaign."""
    return camp.monthly_trends(_period(spark, data_dir, as_of), by="campaign_id")


def executive_summary(spark, data_dir, as_of=DEFAULT_AS_OF, title=rep.DEFAULT_TITLE, generated_at=None):
    """One row of overall totals and rates for the period."""
    ts = generated_at or rep.default_generated_at(as_of)
    return camp.executive_summary(_period(spark, data_dir, as_of), title, ts)


def executive_summary_null_as_value(spark, data_dir, as_of=DEFAULT_AS_OF, title=rep.DEFAULT_TITLE, generated_at=None):
    """The summary row with NULL counted as one more distinct value."""
    ts = generated_at or rep.default_generated_at(as_of)
    return camp.executive_summary(_period(spark, data_dir, as_of), title, ts, null_as_value=True)


def top_campaigns(spark, data_dir, as_of=DEFAULT_AS_OF, k=10, min_deployments=1000):
    """The ``k`` best campaign rows by conversion rate among those with enough deployments."""
    return camp.top_campaigns(campaign_performance(spark, data_dir, as_of), k=k, min_deployments=min_deployments)


def top_campaigns_unfloored(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    """The ``k`` best campaign rows by conversion rate, without a volume floor."""
    return camp.top_campaigns(campaign_performance(spark, data_dir, as_of), k=k, min_deployments=None, section="Top Performing Campaigns")


def campaign_daily_volume(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per campaign and day: volume, outcomes and trailing seven-day contacts."""
    return camp.campaign_daily_volume(_period(spark, data_dir, as_of))


def campaign_channel_offer_rollup(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts and outcomes at campaign/channel/offer, campaign/channel, campaign and total level."""
    return camp.campaign_channel_offer_rollup(_period(spark, data_dir, as_of))


# --- clients ------------------------------------------------------------------------------------


def client_engagement(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per-client totals, rates, recency, tenure and capped engagement score."""
    return cli.client_engagement(_period(spark, data_dir, as_of), as_of)


def client_engagement_linear(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per-client engagement with the linear, unbounded score."""
    return cli.client_engagement(_period(spark, data_dir, as_of), as_of, score="linear")


def client_segments(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per-client engagement with one of five rule-based segments."""
    return cli.client_segments(client_engagement(spark, data_dir, as_of))


def segment_sizes(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Clients, contacts, revenue and mean score per segment."""
    return cli.segment_sizes(client_segments(spark, data_dir, as_of))


def engagement_score_histogram(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Clients per segment and ten-point score band."""
    return cli.engagement_score_histogram(client_segments(spark, data_dir, as_of))


def segment_migration(spark, data_dir, as_of_from="2025-05-31", as_of_to=DEFAULT_AS_OF):
    """Clients moving between segments from one as-of date to a later one."""
    return cli.segment_migration(client_segments(spark, data_dir, as_of_from), client_segments(spark, data_dir, as_of_to))


def rfm_scores(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Recency, frequency and monetary quintile scores per client."""
    return cli.rfm_scores(_period(spark, data_dir, as_of), as_of)


# --- the report job -----------------------------------------------------------------------------


def campaign_report(spark, data_dir, as_of=DEFAULT_AS_OF, title=rep.DEFAULT_TITLE, generated_at=None, out=None):
    """Whole batch report; writes its tables and text under ``out`` and returns the summary row."""
    out = out or job_dir(spark, "campaign_report")
    return rep.campaign_report(_log(spark, data_dir), out, as_of, title, generated_at)


def report_lines(spark, data_dir, as_of=DEFAULT_AS_OF, title=rep.DEFAULT_TITLE, generated_at=None):
    """The numbered text lines of the report: summary, top 5 campaigns, top 10 frequencies."""
    dep = _period(spark, data_dir, as_of)
    ts = generated_at or rep.default_generated_at(as_of)
    summary = camp.executive_summary(dep, title, ts)
    top = camp.top_campaigns(camp.campaign_performance(dep), k=5, min_deployments=None)
    freq = fq.top_frequencies(fq.optimal_frequency(fq.contact_outcomes(dep, [30])), k=10)
    return rep.report_lines(summary, top, freq)


# --- daily-loaded tables ------------------------------------------------------------------------


def _sides(spark, data_dir, table, old_date, new_date):
    path = table_path(data_dir, table)
    return _read_partition(spark, path, old_date), _read_partition(spark, path, new_date)


def partition_overlap(spark, data_dir, table="offer_snapshots", old_date=OLD_DATE, new_date=NEW_DATE,
                      keys: Sequence[str] = part.DEFAULT_KEYS):
    """Row counts and distinct keys in both, only the new and only the old partition."""
    old, new = _sides(spark, data_dir, table, old_date, new_date)
    return part.partition_overlap(old, new, keys)


def partition_key_changes(spark, data_dir, table="offer_snapshots", old_date=OLD_DATE, new_date=NEW_DATE,
                          keys: Sequence[str] = part.DEFAULT_KEYS, sums=None):
    """The partition comparison from stored checksums: only key buckets that differ are read in full.

    ``sums`` names the folder that keeps each day's checksums, so a day is
    summed up once and compared with any other; without it they are made anew.
    """
    sides = _sides(spark, data_dir, table, old_date, new_date)
    kept = [
        mnt.stored_once(part.key_checksums(side, keys), f"{sums or run_dir(spark, 'partition_sums')}/{table}/{to_date(day)}")
        for side, day in zip(sides, (old_date, new_date))
    ]
    return part.overlap_by_checksums(*sides, *kept, keys)


def load_pattern(spark, data_dir, table="offer_snapshots", old_date=OLD_DATE, new_date=NEW_DATE,
                 keys: Sequence[str] = part.DEFAULT_KEYS):
    """The partition comparison with its snapshot / append / inconclusive verdict."""
    return part.load_pattern(partition_overlap(spark, data_dir, table, old_date, new_date, keys))


def partition_load_diagnosis(spark, data_dir, table="offer_snapshots", old_date=OLD_DATE, new_date=NEW_DATE,
                             keys: Sequence[str] = part.DEFAULT_KEYS):
    """Whole diagnostic: read two dated partitions, compare their keys and give the verdict."""
    verdict = load_pattern(spark, data_dir, table, old_date, new_date, keys)
    return verdict.select(
        F.lit(to_date(old_date)).alias("old_date"), F.lit(to_date(new_date)).alias("new_date"), *verdict.columns
    )


def read_partition(spark, data_dir, table="offer_snapshots", value=NEW_DATE):
    """One dated partition of a daily table, tagged with its date as text."""
    return _read_partition(spark, table_path(data_dir, table), value)


def latest_snapshot(spark, data_dir, as_of=DEFAULT_AS_OF, table="offer_snapshots"):
    """The latest loaded partition of the snapshot table on or before ``as_of``."""
    return part.latest_snapshot(read_table(spark, data_dir, table), as_of)


def treatment_window_rows(spark, data_dir, start="2025-08-10", end="2025-08-20", table="offer_treatments"):
    """Treatments loaded in ``[start, end]``, each treatment once."""
    return part.treatment_window_rows(read_table(spark, data_dir, table), start, end)


def partition_row_counts(spark, data_dir, table="offer_snapshots", keys: Sequence[str] = part.DEFAULT_KEYS):
    """Rows, distinct and repeated keys per calendar day of a dated table."""
    return part.partition_row_counts(read_table(spark, data_dir, table), keys)


def daily_load_patterns(spark, data_dir, table="offer_snapshots", keys: Sequence[str] = part.DEFAULT_KEYS):
    """The loading verdict of every day against the calendar day before it."""
    return part.daily_load_patterns(read_table(spark, data_dir, table), keys)


def snapshot_duplicate_keys(spark, data_dir, table="offer_snapshots"):
    """Keys repeated within one load day of the snapshot table."""
    return part.snapshot_duplicate_keys(read_table(spark, data_dir, table))


def offer_history_intervals(spark, data_dir, table="offer_snapshots"):
    """Presence intervals of client-offer pairs over loaded days."""
    return part.offer_history_intervals(read_table(spark, data_dir, table))


def offer_daily_churn(spark, data_dir, table="offer_snapshots"):
    """Pairs added, removed and kept per loaded day."""
    return part.offer_daily_churn(read_table(spark, data_dir, table))


# --- contact pressure, attribution and audience -------------------------------------------------


def client_daily_pressure(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts per client and day, and in the 31 and 91 days ending that day."""
    return pr.client_daily_pressure(_period(spark, data_dir, as_of))


def over_contacted_clients(spark, data_dir, as_of=DEFAULT_AS_OF, min_contacts=8):
    """Clients who reached ``min_contacts`` contacts within a 31-day span."""
    return pr.over_contacted_clients(_period(spark, data_dir, as_of), min_contacts)


def frequency_cap_breaches(spark, data_dir, as_of=DEFAULT_AS_OF, cap=3, days=7):
    """Per channel: client-days over a cap of ``cap`` contacts in ``days`` days."""
    return pr.frequency_cap_breaches(_period(spark, data_dir, as_of), cap, days)


def client_contact_bursts(spark, data_dir, as_of=DEFAULT_AS_OF, gap_days=7):
    """Bursts of contacts per client separated by more than ``gap_days`` quiet days."""
    return pr.client_contact_bursts(_period(spark, data_dir, as_of), gap_days)


def contact_gap_distribution(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts and response rate by channel and gap since the previous contact."""
    return pr.contact_gap_distribution(_period(spark, data_dir, as_of))


def last_touch_attribution(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Conversions and revenue credited to the campaigns of the last touch day."""
    return attr.last_touch_attribution(_period(spark, data_dir, as_of))


def linear_touch_attribution(spark, data_dir, as_of=DEFAULT_AS_OF, days=30):
    """Conversions and revenue split equally over the touches of the previous ``days`` days."""
    return attr.linear_touch_attribution(_period(spark, data_dir, as_of), days)


def response_latency_distribution(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Distribution of days from contact to response per channel."""
    return aud.response_latency_distribution(_period(spark, data_dir, as_of))


def campaign_overlap(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Clients shared by each pair of campaigns."""
    return aud.campaign_overlap(_period(spark, data_dir, as_of))


def channel_mix_per_client(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Clients grouped by the exact set of channels that reached them."""
    return aud.channel_mix_per_client(_period(spark, data_dir, as_of))


def cohort_response_by_first_month(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly activity and response of cohorts by month of first contact."""
    return aud.cohort_response_by_first_month(_period(spark, data_dir, as_of))


def treatment_window_outcomes(spark, data_dir, window_days=14):
    """Per treatment channel: treatments followed by a logged response within ``window_days`` days."""
    return aud.treatment_window_outcomes(read_table(spark, data_dir, "offer_treatments"), _log(spark, data_dir), window_days)


# --- data quality and table maintenance ---------------------------------------------------------


def deployment_quality_summary(spark, data_dir):
    """Rows failing each named data-quality check."""
    return qual.deployment_quality_summary(_log(spark, data_dir))


def quarantine_deployments(spark, data_dir, out=None):
    """Quarantined rows with the checks they fail (passing rows are written as the clean table)."""
    return mnt.quarantine(_log(spark, data_dir), out or job_dir(spark, "quarantine_deployments"))


def duplicate_tactic_report(spark, data_dir):
    """Deployment ids found in more than one row and how the copies differ."""
    return qual.duplicate_tactic_report(_log(spark, data_dir))


def late_arrival_report(spark, data_dir, late_days=7):
    """Per contact month: rows, late rows and the spread of load delays."""
    return qual.late_arrival_report(_log(spark, data_dir), late_days)


def clean_deployments(spark, data_dir, out=None):
    """The log without exact repeats and with only the latest version of each deployment."""
    return mnt.clean(_log(spark, data_dir), out or job_dir(spark, "clean_deployments"))


def apply_outcome_updates(spark, data_dir, table="corrected_contact_log", out=None):
    """The log with the latest outcome correction of each deployment applied, stored as the catalog table ``table``."""
    out = out or job_dir(spark, "apply_outcome_updates")
    return mnt.merge_outcome_updates(_log(spark, data_dir), read_table(spark, data_dir, "outcome_updates"), table, out)


def ingest_deployment_feed(spark, data_dir, out=None):
    """Typed rows parsed from the raw CSV export lines (bad lines quarantined alongside)."""
    return mnt.ingest_feed(read_table(spark, data_dir, "deployment_feed"), out or job_dir(spark, "ingest_deployment_feed"))


def deployment_feed_rejects(spark, data_dir, out=None):
    """Write the export lines that do not fit the schema, with the reason, to a quarantine table and return it."""
    out = out or job_dir(spark, "deployment_feed_rejects")
    feed_rejects(read_table(spark, data_dir, "deployment_feed")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def month_end_restatement(spark, data_dir, last_month="2025-08", out=None):
    """Write the figures of each contact month as known at every month end, and return the table."""
    out = out or job_dir(spark, "month_end_restatement")
    month_ends = rst.month_end_restatement(_log(spark, data_dir), read_table(spark, data_dir, "outcome_updates"), last_month)
    month_ends.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def erase_clients(spark, data_dir, client_ids=("C000000000042",), as_of=DEFAULT_AS_OF, out=None):
    """Write all tables and the report without the given clients; returns the rows removed per table."""
    return era.erase_clients(spark, data_dir, client_ids, out or job_dir(spark, "erase_clients"), as_of)


def refresh_contact_frequency(spark, data_dir, state=None):
    """Contact counts per client and day, kept up to date from the rows loaded since the last run."""
    return cnt.refresh_contact_counts(_log(spark, data_dir), state or _state_dir(spark, data_dir, "refresh_contact_frequency"))


def write_monthly_deployments(spark, data_dir, as_of=DEFAULT_AS_OF, out=None):
    """Write the period rows partitioned by month and report rows per month."""
    return mnt.write_monthly(_log(spark, data_dir), out or job_dir(spark, "write_monthly_deployments"), as_of)


def refresh_monthly_trends(spark, data_dir, as_of=DEFAULT_AS_OF, state=None):
    """Monthly trends kept up to date incrementally from the rows loaded since the last run."""
    return mnt.refresh_monthly_trends(_log(spark, data_dir), state or _state_dir(spark, data_dir, "refresh_monthly_trends"), as_of)


# --- approximate answers for very large logs ----------------------------------------------------


def approx_unique_clients_by_campaign_month(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Estimated distinct clients per campaign and month."""
    return sk.approx_unique_clients_by_campaign_month(_period(spark, data_dir, as_of))


def approx_daily_unique_clients(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Estimated distinct clients per contact day and channel."""
    return sk.approx_daily_unique_clients(_period(spark, data_dir, as_of))


def approx_response_days_quantiles(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Approximate median, 90th and 99th percentile of days to respond per channel."""
    return sk.approx_response_days_quantiles(_period(spark, data_dir, as_of))


def approx_heavy_contact_clients(spark, data_dir, as_of=DEFAULT_AS_OF, share=0.001):
    """Clients holding at least ``share`` of all period contacts."""
    return sk.approx_heavy_contact_clients(_period(spark, data_dir, as_of), share)


def approx_partition_overlap(spark, data_dir, table="offer_snapshots", old_date=OLD_DATE, new_date=NEW_DATE,
                             keys: Sequence[str] = part.DEFAULT_KEYS):
    """Sketch estimates of the partition comparison counts with the verdict."""
    old, new = _sides(spark, data_dir, table, old_date, new_date)
    return sk.approx_partition_overlap(old, new, keys)


# --- models and the SQL reports -----------------------------------------------------------------


def client_kmeans_segments(spark, data_dir, as_of=DEFAULT_AS_OF, k=5):
    """Clients clustered by standardized response, conversion and revenue per contact."""
    return mdl.client_kmeans_segments(client_engagement(spark, data_dir, as_of), k=k)


def frequency_response_curve(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per channel, the non-increasing response-rate curve over recent contact counts."""
    return mdl.frequency_response_curve(_outcomes(spark, data_dir, as_of))


def response_propensity_model(spark, data_dir, as_of=DEFAULT_AS_OF, cutoff="2025-05-31"):
    """Response probability of contacts after ``cutoff`` from a model trained on earlier contacts."""
    return mdl.response_propensity_model(store(contact_frequency(spark, data_dir, as_of)), cutoff)


def client_conversion_propensity(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Conversion probability per client for the last 90 days of the period."""
    return mdl.client_conversion_propensity(_period(spark, data_dir, as_of), as_of)


def optimal_frequency_bootstrap(spark, data_dir, as_of=DEFAULT_AS_OF, replicates=200):
    """Resampled intervals of conversion rate and revenue per channel and contact count."""
    return mdl.optimal_frequency_bootstrap(_outcomes(spark, data_dir, as_of), replicates=replicates)


def campaign_sql_reports(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The analyses as session views, and all SQL reports over them: a JSON text for each report's row."""
    reports = sqlrep.campaign_sql_reports(_log(spark, data_dir), as_of)
    rows = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row")) for name, df in reports.items()]
    return reduce(DataFrame.unionAll, rows)


def response_by_weekday(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts, response and conversion rates per channel and weekday of contact."""
    return aud.response_by_weekday(_period(spark, data_dir, as_of))


def campaign_saturation(spark, data_dir, as_of=DEFAULT_AS_OF, days=30):
    """Share of each campaign's monthly contacts going to clients it contacted in the previous ``days`` days."""
    return pr.campaign_saturation(_period(spark, data_dir, as_of), days)


def channel_switch_effect(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Response rate by channel and whether the previous contact used the same channel."""
    return pr.channel_switch_effect(contact_frequency(spark, data_dir, as_of))


def revenue_by_segment_month(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts, revenue and revenue per contact per client segment and month."""
    return cli.revenue_by_segment_month(_period(spark, data_dir, as_of), client_segments(spark, data_dir, as_of))


def segment_response_by_channel(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Contacts, response and conversion rates per client segment and channel."""
    return cli.segment_response_by_channel(_period(spark, data_dir, as_of), client_segments(spark, data_dir, as_of))


def response_by_contact_number(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Outcomes by a contact's position in its client's timeline."""
    return fq.response_by_contact_number(contact_frequency(spark, data_dir, as_of))


def frequency_effect_within_client(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Responses per 30-day contact count against the same clients' own average, over the cleaned log."""
    return fq.frequency_effect_within_client(qual.clean_deployments(_period(spark, data_dir, as_of)))


def response_delay_curve(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Share of each campaign's contacts answered within each number of days, over the cleaned log."""
    return eff.response_delay_curve(qual.clean_deployments(_period(spark, data_dir, as_of)), as_of)


def frequency_lift_test(spark, data_dir, as_of=DEFAULT_AS_OF, min_sample=100):
    """Which contact frequencies convert better or worse than their channel's lowest one, chance finds controlled."""
    outcomes = cut_lineage(_outcomes(spark, data_dir, as_of))
    return eff.frequency_lift_test(outcomes, fq.optimal_frequency(outcomes, min_sample=min_sample))


def creative_comparison(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Responses of each creative against what its campaign usually gets on the same channels, over the cleaned log."""
    return eff.creative_comparison(qual.clean_deployments(_period(spark, data_dir, as_of)))


def campaign_reach_by_period(spark, data_dir, as_of=DEFAULT_AS_OF, out=None):
    """Exact clients reached by each campaign in any run of months, from its stored clients per month."""
    out = out or job_dir(spark, "campaign_reach_by_period")
    rch.monthly_clients(_period(spark, data_dir, as_of)).write.mode("overwrite").parquet(out)
    return rch.reach_by_period(spark.read.parquet(out))


# --- whole jobs over several tables ---------------------------------------------------------------


def offer_response_report(spark, data_dir):
    """Per offer: treatments sent, delivered, answered and converted, and the revenue earned."""
    return off.offer_response_report(
        read_table(spark, data_dir, "offer_treatments"), read_table(spark, data_dir, "treatment_contacts"),
        qual.clean_deployments(_log(spark, data_dir)),
    )


def client_profile(spark, data_dir, as_of=DEFAULT_AS_OF, out=None):
    """Write one row per client for choosing whom to contact next, and return the table."""
    out = out or job_dir(spark, "client_profile")
    off.client_profile(
        client_segments(spark, data_dir, as_of), _period(spark, data_dir, as_of), latest_snapshot(spark, data_dir, as_of),
        read_table(spark, data_dir, "offer_treatments"), as_of,
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def offer_change_feed(spark, data_dir, day=None, out=None):
    """Write the changes between loaded snapshot days as a table by day; ``day`` replaces only that day's changes."""
    out = out or job_dir(spark, "offer_change_feed")
    return mnt.write_change_feed(read_table(spark, data_dir, "offer_snapshots"), out, day)


def offer_acceptance_after_treatment(spark, data_dir):
    """Daily acceptance rate of active offers by days since the client was last shown the offer."""
    return off.offer_acceptance_after_treatment(read_table(spark, data_dir, "offer_snapshots"), read_table(spark, data_dir, "offer_treatments"))


def next_contact_plan(spark, data_dir, as_of=DEFAULT_AS_OF, out=None):
    """Write the clients to contact next with channel, offer and contacts left, and return the table."""
    out = out or job_dir(spark, "next_contact_plan")
    snapshot = latest_snapshot(spark, data_dir, as_of)
    profile = off.client_profile(
        client_segments(spark, data_dir, as_of), _period(spark, data_dir, as_of), snapshot, read_table(spark, data_dir, "offer_treatments"), as_of
    )
    off.next_contact_plan(profile, snapshot, best_frequency(spark, data_dir, as_of)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def report_from_exports(spark, data_dir, as_of=DEFAULT_AS_OF, out=None):
    """Every analysis of the raw export lines, written as tables and text; returns the monthly trends."""
    return rep.report_from_exports(parse_feed(read_table(spark, data_dir, "deployment_feed")), out or job_dir(spark, "report_from_exports"), as_of)


def nightly_log_refresh(spark, data_dir, as_of=DEFAULT_AS_OF, table=None, out=None):
    """Take export files and corrections into the log's catalog table and rebuild the report from it.

    Name ``table`` and ``out`` to carry on from the previous night; without them a run starts afresh.
    """
    return mnt.nightly_log_refresh(
        _log(spark, data_dir), read_table(spark, data_dir, "deployment_feed"), read_table(spark, data_dir, "outcome_updates"),
        table or f"contact_log_{uuid.uuid4().hex}", out or run_dir(spark, "nightly_log_refresh"), as_of,
    )
