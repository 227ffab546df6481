"""Whole jobs over several tables: what they write, and that running them again changes nothing."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachlytics.operators.campaigns import campaign_performance
from reachlytics.operators.period import analysis_window
from reachlytics.plans import jobs
from reachlytics.plans.contact_counts import refresh_contact_counts
from reachlytics.sources.tables import read_deployments_table

from .oracle import rows_of


def _month_files(spark, table):
    return {tuple(r) for r in spark.table(table).select("log_month", F.input_file_name()).distinct().collect()}


def test_contact_counts_do_not_depend_on_the_runs(spark, sf001, tmp_path):
    log = read_deployments_table(spark, sf001)
    whole = Counter(rows_of(refresh_contact_counts(log, str(tmp_path / "once"), buckets=4)))
    moments = [r[0] for r in log.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    state = str(tmp_path / "often")
    for moment in (moments[len(moments) // 3], moments[len(moments) // 2]):
        known = log.where(F.col("loaded_at") <= F.lit(moment))
        refresh_contact_counts(known, state, buckets=4)
        # Nothing new has landed: the same counts again.
        assert Counter(rows_of(refresh_contact_counts(known, state, buckets=4))) == Counter(rows_of(refresh_contact_counts(known, str(tmp_path / str(moment)), 4)))
    # The rest lands together with more rows of the very last load time seen.
    more = log.where(F.col("loaded_at") == F.lit(moments[len(moments) // 2]))
    refresh_contact_counts(known.unionByName(more), state, buckets=4)
    assert Counter(rows_of(refresh_contact_counts(log.unionByName(more), state, buckets=4))) == Counter(
        rows_of(refresh_contact_counts(log.unionByName(more), str(tmp_path / "again"), buckets=4)))
    assert sum(r[2] for r in whole.elements()) == log.where("deployment_date IS NOT NULL").count()


def test_erased_clients_are_gone_for_good(spark, sf001, tmp_path):
    out = str(tmp_path / "erased")
    for r in jobs.erase_clients(spark, sf001, out=out).collect():
        assert r.rows_before == r.rows_removed + r.rows_left
    assert spark.read.parquet(f"{out}/deployments.parquet").where("client_id = 'C000000000042'").isEmpty()
    again = jobs.erase_clients(spark, out, out=str(tmp_path / "again")).collect()
    assert [r.rows_removed for r in again] == [0] * 6
    assert spark.read.parquet(f"{out}/report/client_segments").where("client_id = 'C000000000042'").isEmpty()
