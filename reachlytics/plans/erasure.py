"""Remove clients from every stored table and from the reports built on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF
from ..operators.feed import client_of_line
from ..sources.tables import conform_deployments, read_table, table_path
from .report import campaign_report


def _only_in_removed(rows: DataFrame, key: str, removed: Column) -> DataFrame:
    """Keys of removed rows that no remaining row has."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.bool_and(removed).alias("_gone")).where("_gone").select(key)


def erase_clients(spark: SparkSession, data_dir: str, client_ids: Iterable[str], out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all tables of ``data_dir`` without the given clients to ``out`` and rebuild the report from them.

    Corrections and treatment links name no client; they go when every
    deployment or treatment that they name is removed.  All other rows stay as
    they are.  The rows of each table are counted while it is written.  ``out``
    is a data folder like ``data_dir`` and gets the report under ``out/report``;
    switch to it once this returns, and delete the old folder.  Returns the
    rows before, removed and left per table.
    """
    ids = sorted(set(client_ids))

    def named(column: str | Column) -> Column:
        value = F.col(column) if isinstance(column, str) else column
        return F.coalesce(value.isin(ids), F.lit(False))

    tables = {name: read_table(spark, data_dir, name) for name in
              ("deployments", "deployment_feed", "outcome_updates", "offer_snapshots", "offer_treatments", "treatment_contacts")}
    deployments = _only_in_removed(tables["deployments"], "tactic_id", named("client_id"))
    treatments = _only_in_removed(tables["offer_treatments"], "trtmnt_id", named("clnt_id"))
    keep = {
        "deployments": lambda rows: rows.where(~named("client_id")),
        "deployment_feed": lambda rows: rows.where(~named(client_of_line(F.col("line")))),
        "outcome_updates": lambda rows: rows.join(deployments, "tactic_id", "left_anti"),
        "offer_snapshots": lambda rows: rows.where(~named("clnt_id")),
        "offer_treatments": lambda rows: rows.where(~named("clnt_id")),
        "treatment_contacts": lambda rows: rows.join(treatments, "trtmnt_id", "left_anti").join(deployments, "tactic_id", "left_anti"),
    }
    totals = []
    for name, rows in tables.items():
        before, left = Observation(), Observation()
        kept = keep[name](rows.observe(before, F.count(F.lit(1)).alias("n"))).select(*rows.columns)
        kept.observe(left, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(table_path(out, name))
        # A part of the plan that turns out to be empty may drop out together with its count.
        n, n_left = before.get.get("n", 0), left.get.get("n", 0)
        totals.append((name, n, n - n_left, n_left))
    campaign_report(conform_deployments(read_table(spark, out, "deployments")), f"{out}/report", as_of)
    return spark.createDataFrame(totals, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")
