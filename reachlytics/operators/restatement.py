"""How figures of past months changed as late rows, new versions and corrections came in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months
from ..functions.metrics import money
from ..schema import DEPLOYMENT_COLUMNS, OUTCOME_COLUMNS


def month_end_restatement(dep: DataFrame, updates: DataFrame, last_month: str, months: int = 18) -> DataFrame:
    """Contacts, responses, conversions and revenue per contact month, as known at every month end.

    The log known at a month end holds the latest version of each deployment
    loaded by then, with the latest correction made by then.  It is not rebuilt
    per month: every version and every correction is valid from one month end to
    another, so each row adds its figures where it appears and takes them back
    where it is replaced.  Running sums over these changes give all month ends
    in one pass, however many they are.
    """
    first = add_months(dt.date.fromisoformat(f"{last_month}-01"), 1 - months)

    def index(moment: Column) -> Column:
        """Number of the first month end that knows of ``moment``; 0 for anything earlier."""
        return F.greatest((F.year(moment) - first.year) * 12 + F.month(moment) - first.month, F.lit(0))

    cols = [c for c in DEPLOYMENT_COLUMNS if c in dep.columns]
    unique = dep.select(*cols).distinct()
    # Versions of a deployment from the newest back; only one with a later load time replaces another.
    newest = Window.partitionBy("tactic_id", "client_id", "deployment_date").orderBy(-F.unix_micros(F.col("loaded_at").cast("timestamp")))
    next_load = F.min("loaded_at").over(newest.rangeBetween(Window.unboundedPreceding, -1))
    never = F.lit(months)
    named = unique.where(F.col("tactic_id").isNotNull()).select("*", F.when(next_load.isNull(), never).otherwise(index(next_load)).alias("_until"))
    nameless = unique.where(F.col("tactic_id").isNull()).withColumn("_until", never)
    contact_month = (F.year("deployment_date") - first.year) * 12 + F.month("deployment_date") - first.month
    versions = named.unionByName(nameless).select("*", F.greatest(index(F.col("loaded_at")), contact_month).alias("_from"), contact_month.alias("_month"))
    versions = versions.where(F.col("_month").between(0, months - 1) & (F.col("_from") < F.col("_until")))

    made = Window.partitionBy("tactic_id").orderBy("updated_at", "update_id")
    fixes = updates.where(F.col("tactic_id").isNotNull()).distinct().select(
        "tactic_id", F.struct(*OUTCOME_COLUMNS).alias("_fix"), index(F.col("updated_at")).alias("_start"),
        F.coalesce(F.lead(index(F.col("updated_at"))).over(made), never).alias("_end"),
    )
    uncorrected = fixes.groupBy("tactic_id").agg(F.min("_start").alias("_end")).select(
        "tactic_id", F.lit(None).cast(fixes.schema["_fix"].dataType).alias("_fix"), F.lit(0).alias("_start"), "_end"
    )
    fixes = fixes.unionByName(uncorrected).where("_start < _end").withColumnRenamed("tactic_id", "_tactic")
    meets = (F.col("tactic_id") == F.col("_tactic")) & (F.col("_from") < F.col("_end")) & (F.col("_start") < F.col("_until"))
    outcome = {c: F.when(F.col("_fix").isNotNull(), F.col(f"_fix.{c}")).otherwise(F.col(c)).alias(c) for c in OUTCOME_COLUMNS}
    known = versions.join(fixes, meets, "left").select(
        *[outcome.get(c, F.col(c)) for c in cols], "_month",
        F.greatest("_from", "_start").alias("_from"), F.least("_until", "_end").alias("_until"),
    ).distinct()

    signs = F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")))
    sign = F.col("_s.sign")
    changes = known.select("*", F.explode(signs).alias("_s")).where(F.col("_s.at") < months).groupBy("_month", F.col("_s.at").alias("_at")).agg(
        F.sum(sign).alias("contacts"),
        F.sum(F.when(F.col("response_flag") == 1, sign).otherwise(0)).alias("responses"),
        F.sum(F.when(F.col("conversion_flag") == 1, sign).otherwise(0)).alias("conversions"),
        F.sum(F.coalesce(money("revenue"), F.lit(0)) * sign).alias("revenue"),
    )
    history = Window.partitionBy("_month").orderBy("_at")
    totals = changes.select(
        "_month", "_at", F.coalesce(F.lead("_at").over(history), never).alias("_next"),
        *[F.sum(c).over(history).alias(c) for c in ("contacts", "responses", "conversions", "revenue")],
    )
    month_end = F.last_day(F.add_months(F.lit(first), F.col("_known")))
    return totals.where("contacts > 0").withColumn("_known", F.explode(F.sequence(F.col("_at"), F.col("_next") - 1))).select(
        F.date_format(F.add_months(F.lit(first), F.col("_month")), "yyyy-MM").alias("contact_month"), month_end.alias("known_at"),
        "contacts", "responses", "conversions", F.col("revenue").cast("double").alias("revenue"),
    )
