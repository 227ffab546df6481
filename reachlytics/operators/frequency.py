"""Contact pressure: per-contact frequency features and what they do to outcomes.

``contact_frequency`` is the heavy step.  A naive window over each client's
whole timeline puts a very active client (or all rows without a client) into a
single task, where a sliding frame costs rows x frame size.  Instead:

1. rows are counted per (client, day) with map-side partial aggregation, so a
   hot client is collapsed to at most one row per calendar day before any
   shuffle;
2. the rolling counts, the count of earlier contacts and the previous contact
   day are window functions over that day table, whose partitions are bounded
   by the number of calendar days a client can have, not by its volume;
3. a row's position in its day is its ``row_number``; a very busy day is first
   cut into pieces along the timeline order (``functions/ordered.py``), and each
   piece adds the rows of the pieces before it, so many tasks rank the day;
4. the rows meet these features in one equi-join that reuses the partitioning
   of step 3.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import money_ratio, money_sum, r2
from ..functions.ordered import PIECE_ROWS, carried, split_groups

DEFAULT_WINDOWS = (30, 60, 90)


def _timelines(dep, windows, count, report_from, report_to, client_col, date_col, id_col):
    """Dated rows keyed by client (NULL a client of its own), the per-(client, day) features and row counts.

    The day table holds, per client and day, the rows before that day, the
    previous contact day and the rolling counts; its windows run over one row
    per client and calendar day.
    """
    if count not in ("rows", "ids"):
        raise ValueError("count must be 'rows' or 'ids'")
    base = dep.where(F.col(date_col).isNotNull())
    keyed = base.select(
        "*",
        F.coalesce(F.col(client_col), F.lit("")).alias("_ck"),
        F.col(client_col).isNull().alias("_cn"),
    )
    tally = F.count(F.lit(1)) if count == "rows" else F.count(F.col(id_col))
    daily = keyed.groupBy("_ck", "_cn", date_col).agg(F.count(F.lit(1)).alias("_n"), tally.alias("_t"))
    timeline = Window.partitionBy("_ck", "_cn").orderBy(F.unix_date(F.col(date_col)))
    day_feats = [
        F.coalesce(F.sum("_n").over(timeline.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag(F.col(date_col)).over(timeline).alias("_prev_day"),
    ] + [F.sum("_t").over(timeline.rangeBetween(-int(n), 0)).alias(f"_w{n}") for n in windows]
    sizes = daily.select("_ck", "_cn", date_col, F.col("_n").alias("_size"))
    daily = daily.select("_ck", "_cn", date_col, *day_feats)
    if report_from is not None:
        keyed = keyed.where(F.col(date_col) >= F.lit(report_from))
    if report_to is not None:
        keyed = keyed.where(F.col(date_col) <= F.lit(report_to))
    return base, keyed, daily, sizes


def contact_counts(
    dep: DataFrame,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    count: str = "rows",
    report_from=None,
    report_to=None,
    client_col: str = "client_id",
    date_col: str = "deployment_date",
    id_col: str = "tactic_id",
) -> DataFrame:
    """Each contact with only its rolling counts ``contacts_last_{N}d`` (as in ``contact_frequency``).

    For analyses that need the counts but not the sequence number or gap: no
    position inside a day is computed, so the rows meet the day table in one
    equi-join on (client, day), where AQE can split a skewed key.
    """
    base, keyed, daily, _ = _timelines(dep, windows, count, report_from, report_to, client_col, date_col, id_col)
    joined = keyed.join(daily.select("_ck", "_cn", date_col, *[f"_w{n}" for n in windows]), ["_ck", "_cn", date_col], "inner")
    return joined.select(
        *[F.col(c) for c in base.columns], *[(F.col(f"_w{n}") - 1).cast("bigint").alias(f"contacts_last_{n}d") for n in windows]
    )


def contact_frequency(
    dep: DataFrame,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    count: str = "rows",
    report_from=None,
    report_to=None,
    client_col: str = "client_id",
    date_col: str = "deployment_date",
    id_col: str = "tactic_id",
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Add to each contact the gap since the client's previous contact, its sequence number
    and rolling contact counts.

    * ``days_since_last_contact``: days from the previous row of the client's
      timeline; NULL on the first, 0 on a same-day repeat.
    * ``contact_number``: 1-based position in the timeline, ordered by date,
      then id (NULL last), then the remaining columns.
    * ``contacts_last_{N}d``: the client's rows dated within ``[d - N, d]``
      minus 1; same-day rows count each other.  With ``count="ids"`` only rows
      carrying an id count (the result can then be -1).

    All NULL-client rows form one timeline.  Rows with a NULL date are not
    placed on any timeline and drop.  When ``report_from``/``report_to`` are
    given the features are computed over every input row but only rows dated
    in that range are returned (full-history features for a period).

    A client's day with more than ``piece_rows`` rows is ranked in pieces; this
    does not change the result.
    """
    base, keyed, daily, sizes = _timelines(dep, windows, count, report_from, report_to, client_col, date_col, id_col)
    day = ["_ck", "_cn", date_col]
    order = ["_no_id", id_col, *(c for c in base.columns if c not in (date_col, id_col))]
    rows = split_groups(keyed.withColumn("_no_id", F.col(id_col).isNull()), day, order, sizes, piece_rows)
    offsets = carried(rows, day, {"_offset": (F.sum, F.lit(1))})
    # A day has one row here, or one per piece if it was cut.
    pieces = daily.join(F.broadcast(offsets), day, "left").fillna(0, ["_piece", "_offset"])
    inside = F.row_number().over(Window.partitionBy(*day, "_piece").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    joined = rows.withColumn("_inside", inside).join(pieces, [*day, "_piece"]).withColumn("_pos", F.col("_offset") + F.col("_inside"))
    out = [F.col(c) for c in base.columns] + [
        F.when(F.col("_pos") > 1, F.lit(0))
        .otherwise(F.datediff(F.col(date_col), F.col("_prev_day")))
        .cast("int")
        .alias("days_since_last_contact"),
        (F.col("_before") + F.col("_pos")).cast("int").alias("contact_number"),
    ] + [(F.col(f"_w{n}") - 1).cast("bigint").alias(f"contacts_last_{n}d") for n in windows]
    return joined.select(*out)


def _outcome_sums() -> dict[str, Column]:
    """Sums over contacts that outcome rates, mean revenue and its deviation can be computed from after merging."""
    revenue = F.col("revenue").cast("double")
    return {
        "responses": F.sum("response_flag"),
        "response_flags": F.count("response_flag"),
        "conversions": F.sum("conversion_flag"),
        "conversion_flags": F.count("conversion_flag"),
        "revenue_total": money_sum("revenue"),
        "revenue_values": F.count("revenue"),
        "revenue_squares": F.sum(revenue * revenue),
    }


def contact_outcomes(dep: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS, count: str = "rows") -> DataFrame:
    """Outcome sums per client, contact day and channel, with the client's ``contacts_last_{N}d`` on that day.

    ``frequency_impact`` and ``optimal_frequency`` take this table in place of
    single contacts.  The log is summed before the first shuffle, and the
    rolling counts are windows over at most one row per client, day and
    channel, so no contact is joined back.
    """
    if count not in ("rows", "ids"):
        raise ValueError("count must be 'rows' or 'ids'")
    daily = dep.where(F.col("deployment_date").isNotNull()).groupBy("client_id", "deployment_date", "channel").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("tactic_id").alias("contacts_with_id"),
        *[total.alias(name) for name, total in _outcome_sums().items()],
        F.count_if(F.col("response_flag") == 1).alias("responded"),
        F.count_if(F.col("response_flag").isin(0, 1)).alias("response_known"),
        F.count_if(F.col("conversion_flag") == 1).alias("converted"),
        F.count_if(F.col("conversion_flag").isin(0, 1)).alias("conversion_known"),
    )
    timeline = Window.partitionBy("client_id").orderBy(F.unix_date("deployment_date"))
    tally = F.sum("contacts" if count == "rows" else "contacts_with_id")
    return daily.select("*", *[(tally.over(timeline.rangeBetween(-int(n), 0)) - 1).alias(f"contacts_last_{n}d") for n in windows])


def _outcomes_by(freq: DataFrame, keys: Sequence[str], count: str, *more: Column) -> DataFrame:
    """Outcome sums per ``keys``, from single contacts or from ``contact_outcomes``, with ``_n`` the contacts
    counted, ``_avg`` the exact mean revenue and ``_sd`` its sample deviation (NULL under two values)."""
    sums = _outcome_sums()
    if "revenue_squares" in freq.columns:
        n = F.sum("contacts" if count == "rows" else "contacts_with_id")
        sums = {name: F.sum(name) for name in sums}
    else:
        n = F.count(F.lit(1)) if count == "rows" else F.count("tactic_id")
    g = freq.groupBy(*keys).agg(n.alias("_n"), *[total.alias(name) for name, total in sums.items()], *more)
    values, total = F.col("revenue_values"), F.col("revenue_total").cast("double")
    squares = F.greatest(F.col("revenue_squares") - F.try_divide(total * total, values.cast("double")), F.lit(0.0))
    return g.select(
        "*",
        money_ratio("revenue_total", values).alias("_avg"),
        F.when(values > 1, F.sqrt(squares / (values - 1))).alias("_sd"),
    )


def frequency_impact(
    freq: DataFrame,
    window: int = 30,
    min_sample: int = 30,
    count: str = "rows",
    percent: bool = True,
    rounded: bool = True,
) -> DataFrame:
    """Outcomes by the number of contacts in the previous ``window`` days.

    Buckets with fewer than ``min_sample`` rows are left out; ``confidence_level``
    is a sample-size label only (High >= 1000, Medium >= 100, else Low).  Flags
    and revenue are averaged over their non-NULL values.  ``freq`` holds single
    contacts with their counts, or ``contact_outcomes``.
    """
    bucket = f"contacts_last_{window}d"
    scale = 100.0 if percent else 1.0
    rnd = r2 if rounded else (lambda c: c)
    g = _outcomes_by(freq, [bucket], count, F.count_distinct("client_id").alias("unique_clients")).withColumnRenamed("_n", "deployment_count")
    if min_sample:
        g = g.where(F.col("deployment_count") >= int(min_sample))
    dc = F.col("deployment_count")
    return g.select(
        F.col(bucket).cast("bigint").alias(bucket),
        dc.cast("bigint").alias("deployment_count"),
        F.col("unique_clients").cast("bigint").alias("unique_clients"),
        rnd(F.try_divide(F.lit(scale) * F.col("responses"), F.col("response_flags").cast("double"))).alias("avg_response_rate"),
        rnd(F.try_divide(F.lit(scale) * F.col("conversions"), F.col("conversion_flags").cast("double"))).alias("avg_conversion_rate"),
        rnd(F.col("_avg")).cast("double").alias("avg_revenue"),
        rnd(F.col("_sd")).alias("revenue_stddev"),
        F.when(dc >= 1000, "High").when(dc >= 100, "Medium").otherwise("Low").alias("confidence_level"),
    ).orderBy(bucket)


def optimal_frequency(
    freq: DataFrame,
    window: int = 30,
    min_sample: int = 100,
    count: str = "rows",
    percent: bool = True,
    rounded: bool = True,
) -> DataFrame:
    """Outcomes per channel and recent-contact bucket, with conversion lift and revenue rank.

    Buckets under ``min_sample`` rows are dropped first; the lift compares each
    bucket's unrounded conversion mean with that of the channel's lowest kept
    bucket, computed from integer counts so the rounding is exact; the rank
    orders the channel's buckets by unrounded mean revenue, highest first,
    NULL last, with gaps after ties.
    """
    bucket = f"contacts_last_{window}d"
    scale = 100.0 if percent else 1.0
    rnd = r2 if rounded else (lambda c: c)
    g = _outcomes_by(freq, ["channel", bucket], count).withColumnRenamed("_n", "sample_size")
    if min_sample:
        g = g.where(F.col("sample_size") >= int(min_sample))
    by_bucket = Window.partitionBy("channel").orderBy(F.col(bucket).asc())
    base = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = g.select(
        "*",
        F.first("conversions").over(base).alias("_c0"),
        F.first("conversion_flags").over(base).alias("_cm0"),
        F.rank().over(Window.partitionBy("channel").orderBy(F.col("_avg").desc_nulls_last())).alias("revenue_rank"),
    )
    lift_num = F.col("conversions").cast("double") * F.col("_cm0") - F.col("_c0").cast("double") * F.col("conversion_flags")
    lift_den = F.col("conversion_flags").cast("double") * F.col("_c0")
    return g.select(
        "channel",
        F.col(bucket).cast("bigint").alias(bucket),
        F.col("sample_size").cast("bigint").alias("sample_size"),
        rnd(F.try_divide(F.lit(scale) * F.col("responses"), F.col("response_flags").cast("double"))).alias("response_rate"),
        rnd(F.try_divide(F.lit(scale) * F.col("conversions"), F.col("conversion_flags").cast("double"))).alias("conversion_rate"),
        rnd(F.col("_avg")).cast("double").alias("avg_revenue"),
        rnd(F.col("_sd")).alias("revenue_std"),
        rnd(F.try_divide(F.lit(100.0) * lift_num, lift_den)).alias("conversion_lift_pct"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy(F.col("channel").asc_nulls_first(), bucket)


def attach_outcomes(
    features: DataFrame,
    dep: DataFrame,
    on: str = "tactic_id",
    feature_cols: Iterable[str] = ("tactic_id", "client_id", "deployment_date", "contacts_last_30d"),
    outcome_cols: Iterable[str] = ("channel", "response_flag", "conversion_flag", "revenue"),
) -> DataFrame:
    """Join per-deployment features to the log's channel and outcomes on the deployment id.

    Inner equi-join: an id present k times on the left and m times on the right
    gives k x m rows; NULL ids match nothing.  Spark picks the join strategy
    (broadcast only when its size estimate of a side is under the threshold).
    """
    left = features.select(*feature_cols)
    right = dep.select(on, *outcome_cols)
    return left.join(right, on, "inner").select(*feature_cols, *outcome_cols)


def best_frequency(optimal: DataFrame, window: int = 30) -> DataFrame:
    """Each channel's bucket with the highest average revenue; ties are all kept."""
    bucket = f"contacts_last_{window}d"
    return (
        optimal.where(F.col("revenue_rank") == 1)
        .select(
            F.lit("Optimal Contact Frequency by Channel").alias("report_section"),
            "channel",
            F.col(bucket).alias(f"optimal_contacts_per_{window}d"),
            "response_rate",
            "conversion_rate",
            "avg_revenue",
            "sample_size",
        )
        .orderBy(F.col("channel").asc_nulls_first(), f"optimal_contacts_per_{window}d")
    )


def top_frequencies(optimal: DataFrame, k: int = 10, window: int = 30) -> DataFrame:
    """The ``k`` (channel, bucket) cells with the highest average revenue, ties broken on the cell."""
    bucket = f"contacts_last_{window}d"
    return optimal.orderBy(
        F.col("avg_revenue").desc_nulls_last(), F.col("channel").asc_nulls_first(), F.col(bucket).asc()
    ).limit(int(k))


def response_by_contact_number(freq: DataFrame) -> DataFrame:
    """Outcomes by a contact's position in its client's timeline: do later contacts still pay off?"""
    g = _outcomes_by(freq.where(F.col("client_id").isNotNull()), ["contact_number"], "rows")
    return g.select(
        "contact_number",
        F.col("_n").cast("bigint").alias("contacts"),
        r2(F.try_divide(F.lit(100.0) * F.col("responses"), F.col("response_flags").cast("double"))).alias("response_rate"),
        r2(F.try_divide(F.lit(100.0) * F.col("conversions"), F.col("conversion_flags").cast("double"))).alias("conversion_rate"),
        r2(F.col("_avg")).cast("double").alias("avg_revenue"),
    )


def frequency_effect_within_client(dep: DataFrame, window: int = 30) -> DataFrame:
    """Responses per recent-contact count against what the same clients give on average.

    Busy clients differ from quiet ones, so comparing counts across clients
    mixes who is contacted with how often.  Here each contact is expected to
    bring its client's own response rate; an index under 100 means that clients
    answer less than they usually do.  Clients seen at only one count are left
    out.  Contacts are summed per client and day before any window.
    """
    bucket = f"contacts_last_{window}d"
    known = F.col("response_flag").isin(0, 1)
    days = dep.where(F.col("client_id").isNotNull() & F.col("deployment_date").isNotNull()).groupBy("client_id", "deployment_date").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(known).alias("_n"), F.count_if(F.col("response_flag") == 1).alias("_r")
    )
    recent = Window.partitionBy("client_id").orderBy(F.unix_date("deployment_date")).rangeBetween(-int(window), 0)
    cells = days.withColumn(bucket, F.sum("_all").over(recent) - 1).where(F.col("_n") > 0).groupBy("client_id", bucket).agg(
        F.sum("_n").alias("_n"), F.sum("_r").alias("_r")
    )
    client = Window.partitionBy("client_id")
    compared = cells.select(
        "*", F.count(F.lit(1)).over(client).alias("_counts"), (F.sum("_r").over(client) / F.sum("_n").over(client)).alias("_rate")
    ).where(F.col("_counts") > 1)
    return compared.groupBy(bucket).agg(
        F.sum("_n").cast("bigint").alias("contacts"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("_r").cast("bigint").alias("responses"),
        F.sum(F.col("_n") * F.col("_rate")).alias("expected_responses"),
    ).withColumn("response_index", F.try_divide(F.lit(100.0) * F.col("responses"), F.col("expected_responses")))
