"""Models over the contact log: client clusters, response and conversion propensity,
the contact-fatigue curve and resampled intervals for the best contact frequency.

Model fitting uses Spark MLlib, whose estimators aggregate over partitions
(gradient and centre sums) and keep only the model on the driver.  The one
per-group Python step, the isotonic fit, runs on an aggregated table of at
most one row per (channel, contact count).
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, to_date
from ..functions.metrics import r2
from ..sources.workspace import cut_lineage

KMEANS_FEATURES = ("response_rate", "conversion_rate", "revenue_per_contact")


def _nearest(centres: list[tuple[float, ...]], dims: int):
    """Cluster number of the nearest centre (first on ties) and the distance to it, as columns."""
    dist2 = [sum((F.col(f"_z{j}") - F.lit(float(c[j]))) ** 2 for j in range(dims)) for c in centres]
    best = F.least(*dist2) if len(dist2) > 1 else dist2[0]
    cluster = None
    for i in reversed(range(len(dist2))):
        cluster = F.when(dist2[i] == best, F.lit(i)) if cluster is None else F.when(dist2[i] == best, F.lit(i)).otherwise(cluster)
    return cluster.cast("int"), F.sqrt(best)


def client_kmeans_segments(engagement: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Cluster clients by standardized response rate, conversion rate and revenue per contact.

    Features are z-scores over the clients (population standard deviation,
    0 when it is 0; NULL counts as 0).  MLlib k-means (k-means|| start) finds
    the clusters; Lloyd steps then run until no client changes its cluster, so
    the result is a fixed point: each centre is the mean of its members and every
    client sits with its nearest centre.  Each step is one aggregate over the
    checkpointed features; only the k centres come back to the driver.
    """
    e = engagement.where(F.col("client_id").isNotNull()).select(
        "client_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in KMEANS_FEATURES]
    )
    stats = e.agg(*[F.avg(c).alias(f"_m_{c}") for c in KMEANS_FEATURES], *[F.stddev_pop(c).alias(f"_s_{c}") for c in KMEANS_FEATURES]).first()
    dims = len(KMEANS_FEATURES)
    z = []
    for c in KMEANS_FEATURES:
        m, s = stats[f"_m_{c}"] or 0.0, stats[f"_s_{c}"] or 0.0
        z.append((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
    axes = [f"_z{i}" for i in range(dims)]
    zdf = cut_lineage(e.select("client_id", *[x.alias(a) for x, a in zip(z, axes)]))
    distinct_points = zdf.select(*axes).distinct().limit(int(k)).count()
    if distinct_points == 0:
        return zdf.select("client_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=axes, outputCol="features").transform(zdf)
    model = KMeans(k=min(int(k), distinct_points), seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(vec)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    before, spread = F.lit(-1), float("inf")
    while True:
        cluster, dist = _nearest(centres, dims)
        members = zdf.select(cluster.alias("_c"), (cluster != before).alias("_moved"), (dist * dist).alias("_d2"), *axes).groupBy("_c").agg(
            F.count_if("_moved").alias("_moved"), F.sum("_d2").alias("_d2"), *[F.avg(a).alias(a) for a in axes]
        ).collect()
        total = sum(r["_d2"] for r in members)
        empty = sorted(set(range(len(centres))) - {r["_c"] for r in members})
        # Every step lowers the squared distances until the clusters are stable; a step that
        # moves clients without lowering them only settles ties within rounding.
        if not empty and (total >= spread or not any(r["_moved"] for r in members)):
            return zdf.select("client_id", cluster.alias("cluster"), dist.alias("distance"))
        before, spread = cluster, total
        for r in members:
            centres[r["_c"]] = tuple(float(r[a]) for a in axes)
        if empty:
            # An empty cluster restarts at the client farthest from its own centre.
            far = zdf.select(dist.alias("_d"), *axes).agg(F.max_by(F.struct(*axes), "_d").alias("_p")).first()["_p"]
            centres[empty[0]] = tuple(float(far[a]) for a in axes)
            spread = float("inf")


def frequency_response_curve(outcomes: DataFrame, window: int = 30) -> DataFrame:
    """Per channel, the best non-increasing response-rate curve over recent contact counts.

    ``outcomes`` holds ``contact_outcomes``, summed to (channel, count) cells; the isotonic fit then
    runs per channel with ``applyInPandas`` on at most one row per cell.
    """
    bucket = f"contacts_last_{window}d"
    cells = (
        outcomes.where(F.col("channel").isNotNull() & (F.col("response_known") > 0))
        .groupBy("channel", bucket)
        .agg(F.sum("response_known").alias("rows"), (F.sum("responded") / F.sum("response_known")).alias("observed_rate"))
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # Weighted least-squares non-increasing fit by pooling adjacent violators.
        # Defined here so it travels to the Python workers with the job.
        pdf = pdf.sort_values(bucket)
        vals, wts, sizes = [], [], []
        for yi, wi in zip(pdf["observed_rate"].to_numpy(), pdf["rows"].to_numpy()):
            vals.append(float(yi))
            wts.append(float(wi))
            sizes.append(1)
            while len(vals) > 1 and vals[-2] < vals[-1]:
                v2, w2, s2 = vals.pop(), wts.pop(), sizes.pop()
                v1, w1, s1 = vals.pop(), wts.pop(), sizes.pop()
                vals.append((v1 * w1 + v2 * w2) / (w1 + w2))
                wts.append(w1 + w2)
                sizes.append(s1 + s2)
        pdf["fitted_rate"] = np.repeat(vals, sizes)
        return pdf[["channel", bucket, "rows", "observed_rate", "fitted_rate"]]

    schema = f"channel string, {bucket} bigint, rows bigint, observed_rate double, fitted_rate double"
    return cells.groupBy("channel").applyInPandas(fit, schema)


PROPENSITY_CATEGORIES = ("channel", "offer_type", "campaign_id")
PROPENSITY_NUMBERS = ("contact_number", "contacts_last_30d", "contacts_last_60d", "contacts_last_90d")


def _row_features(df: DataFrame) -> DataFrame:
    gap = F.col("days_since_last_contact")
    return df.select(
        "*",
        F.coalesce(gap, F.lit(9999)).cast("double").alias("_gap"),
        gap.isNull().cast("double").alias("_first"),
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(f"_{c}") for c in PROPENSITY_CATEGORIES],
        *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in PROPENSITY_NUMBERS],
    )


def _fit_to_tolerance(stages: list, rows: DataFrame) -> PipelineModel:
    """Fit feature stages and the regression after them, which gets more iterations until its tolerance ends them."""
    *features, regression = stages
    prepared = Pipeline(stages=features).fit(rows)
    inputs = prepared.transform(rows)
    while True:
        model = regression.fit(inputs)
        if len(model.summary.objectiveHistory) <= regression.getMaxIter():
            return PipelineModel([prepared, model])
        regression = regression.copy({regression.maxIter: 4 * regression.getMaxIter()})


def response_propensity_model(freq: DataFrame, cutoff="2025-05-31", reg: float = 0.01) -> DataFrame:
    """Train a logistic model of response on contacts up to ``cutoff`` and score later contacts.

    Features: channel, offer and campaign (one-hot, unseen values kept in
    their own slot) and the contact-pressure features of the row.
    """
    day = to_date(cutoff)
    data = _row_features(freq)
    train = data.where((F.col("deployment_date") <= F.lit(day)) & F.col("response_flag").isin(0, 1)).withColumn(
        "label", F.col("response_flag").cast("double")
    )
    score = data.where(F.col("deployment_date") > F.lit(day))
    cats = [f"_{c}" for c in PROPENSITY_CATEGORIES]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(
            inputCols=[f"{c}_v" for c in cats] + [f"_l_{c}" for c in PROPENSITY_NUMBERS] + ["_gap", "_first"],
            outputCol="features",
        ),
        LogisticRegression(regParam=reg, maxIter=50, standardization=True),
    ]
    if train.isEmpty():
        raise ValueError(f"no contact up to {day} has a known response to learn from")
    model = _fit_to_tolerance(stages, train)
    scored = model.transform(score)
    return scored.select(
        "tactic_id", "client_id", "deployment_date", vector_to_array("probability")[1].alias("response_probability")
    )


def client_conversion_propensity(dep: DataFrame, as_of=DEFAULT_AS_OF, horizon_days: int = 90, reg: float = 0.01) -> DataFrame:
    """Learn who converts in the last ``horizon_days`` of the period from earlier history; score every client.

    Features per client come only from rows dated up to the cut (counts,
    rates, revenue, recency, channels used); the label is a conversion after
    the cut.  One row per client with history before the cut.
    """
    cut = to_date(as_of) - dt.timedelta(days=int(horizon_days))
    c = dep.where(F.col("client_id").isNotNull())
    hist = c.where(F.col("deployment_date") <= F.lit(cut))
    after = c.where(F.col("deployment_date") > F.lit(cut)).groupBy("client_id").agg(
        F.max((F.col("conversion_flag") == 1).cast("int")).alias("label")
    )
    feats = hist.groupBy("client_id").agg(
        F.log1p(F.count(F.lit(1))).alias("f_contacts"),
        F.avg((F.col("response_flag") == 1).cast("double")).alias("f_resp"),
        F.avg((F.col("conversion_flag") == 1).cast("double")).alias("f_conv"),
        F.log1p(F.greatest(F.coalesce(F.sum("revenue"), F.lit(0.0)), F.lit(0.0))).alias("f_rev"),
        F.log1p(F.datediff(F.lit(cut), F.max("deployment_date")).cast("double")).alias("f_recency"),
        F.log1p(F.datediff(F.max("deployment_date"), F.min("deployment_date")).cast("double")).alias("f_tenure"),
        # At most one entry per channel in use.
        F.collect_set(F.coalesce(F.upper(F.trim(F.col("channel"))), F.lit(""))).alias("_channels"),
    )
    data = feats.join(after, "client_id", "left").select(
        "*", F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("_label")
    ).drop("label").withColumnRenamed("_label", "label")
    cols = [x for x in data.columns if x.startswith("f_")]
    filled = data.fillna(0.0, subset=cols)
    if filled.isEmpty():
        raise ValueError(f"no client has contacts up to {cut} to learn from")
    model = _fit_to_tolerance([
        CountVectorizer(inputCol="_channels", outputCol="_used", binary=True),
        VectorAssembler(inputCols=[*cols, "_used"], outputCol="features"),
        LogisticRegression(labelCol="_y", regParam=reg, maxIter=50),
    ], filled.withColumn("_y", F.col("label").cast("double")))
    return model.transform(filled).select("client_id", "label", vector_to_array("probability")[1].alias("probability"))


def _poisson_one_steps() -> list[float]:
    """Cumulative probabilities of a Poisson(1) weight, up to what a 52-bit uniform number can tell apart from 1."""
    steps, term, total, k = [], math.exp(-1), 0.0, 0
    while 1 - total > 2.0**-52 and term > 2.0**-53:
        total += term
        steps.append(total)
        k += 1
        term /= k
    return steps


def optimal_frequency_bootstrap(outcomes: DataFrame, replicates: int = 200, min_sample: int = 100, window: int = 30,
                                level: float = 0.95, seed: int = 17, blocks: int = 1000) -> DataFrame:
    """Resampled confidence intervals of conversion rate and mean revenue per channel and contact count,
    and how often each cell is its channel's best by mean revenue across resamples.

    Block bootstrap over ``contact_outcomes``: one pass sums the contacts of each
    cell into at most ``blocks`` blocks by a hash of client and day; each replicate then gives every block a
    Poisson(1) weight drawn from a hash of the block and the replicate number.
    The resampling work depends on the number of cells, not on the size of the
    log, and the draws are reproducible and survive task retries.
    """
    bucket = f"contacts_last_{window}d"
    block = F.pmod(F.xxhash64("client_id", "deployment_date"), F.lit(int(blocks))).alias("_block")
    sums = outcomes.groupBy("channel", bucket, block).agg(
        F.sum("conversion_flags").alias("_cn"), F.sum("conversions").alias("_cs"),
        F.sum("revenue_values").alias("_vn"), F.sum("revenue_total").cast("double").alias("_vs"), F.sum("contacts").alias("_n"),
    )
    rep = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("_b"))
    draw = F.xxhash64("channel", bucket, "_block", "_b", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
    u = draw.cast("double") / F.lit(float(1 << 52))
    weight = sum(((F.col("_u") > F.lit(p)).cast("int") for p in _poisson_one_steps()), F.lit(0))
    rep = rep.withColumn("_u", u).withColumn("_w", weight).where(F.col("_w") > 0)
    cells = rep.groupBy("channel", bucket, "_b").agg(
        *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in ("_cn", "_cs", "_vn", "_vs")]
    ).select(
        "channel", bucket, "_b",
        F.try_divide(F.lit(100.0) * F.col("_cs"), F.col("_cn").cast("double")).alias("_conv"),
        F.try_divide(F.col("_vs"), F.col("_vn").cast("double")).alias("_rev"),
    )
    observed = sums.groupBy("channel", bucket).agg(
        F.sum("_n").alias("sample_size"),
        F.try_divide(F.sum("_cs"), F.sum("_cn").cast("double")).alias("_c"),
        F.try_divide(F.sum("_vs"), F.sum("_vn").cast("double")).alias("_v"),
    ).where(F.col("sample_size") >= int(min_sample))
    cells = cells.join(observed.select("channel", bucket), ["channel", bucket], "left_semi")
    best = Window.partitionBy("channel", "_b").orderBy(F.col("_rev").desc_nulls_last(), F.col(bucket))
    cells = cells.withColumn("_is_best", (F.row_number().over(best) == 1).cast("int"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    spread = cells.groupBy("channel", bucket).agg(
        F.percentile_approx("_conv", [lo, hi], 10000).alias("_ci_c"),
        F.percentile_approx("_rev", [lo, hi], 10000).alias("_ci_v"),
        (F.sum("_is_best") / F.lit(float(replicates))).alias("best_share"),
    )
    out = observed.join(spread, ["channel", bucket], "left")
    return out.select(
        "channel",
        F.col(bucket).cast("bigint").alias(bucket),
        F.col("sample_size").cast("bigint").alias("sample_size"),
        r2(F.lit(100.0) * F.col("_c")).alias("conversion_rate"),
        r2(F.col("_ci_c")[0]).alias("conversion_rate_low"),
        r2(F.col("_ci_c")[1]).alias("conversion_rate_high"),
        r2(F.col("_v")).alias("avg_revenue"),
        r2(F.col("_ci_v")[0]).alias("avg_revenue_low"),
        r2(F.col("_ci_v")[1]).alias("avg_revenue_high"),
        F.coalesce(F.col("best_share"), F.lit(0.0)).alias("best_share"),
    )
