"""Models trained on sensor history: fault detection, daily profiles and hourly forecasts."""

import math
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import DAY_MS, HOUR_MS, floor_to, time_of_day_bucket
from citygauge.operators.joins import lookup
from citygauge.operators.packets import IS_MEASURED, explode_samples
from citygauge.operators.quality import MAX_DELAY_MS, MIN_DELAY_MS
from citygauge.operators.series import Series
from citygauge.schemas import SENSOR_KEY
from citygauge.session import run_concurrently, materialize
from citygauge.sources.tables import Tables

# Sensors whose id's MD5 starts with one of these digits (25% of sensors) form the test split.
HELD_OUT_DIGITS = ("0", "1", "2", "3")

PROFILE_PARTS = 6
PROFILE_CLUSTERS = 4
CLUSTERING_STARTS = 4

# Each hour is forecast from the training data within this many hours of its time of day.
FORECAST_RADIUS_HOURS = 2

# `step` is the absolute difference between consecutive readings in a packet. Log transforms limit
# the influence of outliers and make sensors with different units comparable.
_FAULT_FEATURES = {
    "stuck_share": "avg(int(step = 0))",
    "noise": "avg(ln(step))",
    "step_scatter": "stddev_pop(ln(step))",
    "spikiness": "ln(avg(step)) - avg(ln(step))",
    "trend": "try_divide(covar_pop(v, day), stddev_pop(v) * stddev_pop(day))",
    "drift": "try_divide(regr_slope(v, day), exp(avg(ln(step))))",
    "size_scatter": "stddev_pop(ln(n_readings))",
    "size_skew": "skewness(ln(n_readings))",
    "late_share": f"avg(int(lag_ms > {MAX_DELAY_MS}))",
    "early_share": f"avg(int(lag_ms < {MIN_DELAY_MS}))",
    "lag_scatter": "stddev_pop(log1p(abs(lag_ms)))",
}


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reporting sensor's fault probability, using inspection results as labels.

    Sensors have unrelated failure modes, such as stuck values, drift or dropped samples, which
    suits a random forest. The 'test' split is excluded from training.
    """
    tables = Tables(spark, data_dir)
    inspections = tables.read("inspections").dropna(subset=["sensor_id", "faulty"])
    labels = inspections.groupBy("sensor_id").agg(
        F.expr("max_by(faulty, (inspected_ms, inspection_id)) AS label")
    )
    split = f"""CASE WHEN label IS NULL THEN 'unlabelled'
                     WHEN left(md5(sensor_id), 1) IN {HELD_OUT_DIGITS} THEN 'test'
                     ELSE 'train' END"""
    sensors = _build_fault_features(tables.packet_log().sound).join(
        labels, "sensor_id", "left"
    )
    sensors = materialize(sensors.withColumn("split", F.expr(split)))

    training = sensors.where("split = 'train'").selectExpr(
        "features", "double(label) AS label"
    )
    fault_rate = training.agg(F.avg("label")).collect()[0][0] or 0.0
    if 0 < fault_rate < 1:
        # Each fault appears in the extreme few percent of one feature, so the bins must be fine.
        # Disabling bootstrapping makes the model independent of the order of the training rows.
        classifier = RandomForestClassifier(
            numTrees=40,
            maxDepth=6,
            maxBins=256,
            minInstancesPerNode=2,
            bootstrap=False,
            seed=0,
        )
        scored = classifier.fit(training).transform(
            sensors.withColumnRenamed("label", "verdict")
        )
        sensors = scored.withColumnRenamed("verdict", "label")
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(fault_rate)
    return sensors.select("sensor_id", "label", "split", score.alias("fault_score"))


def _build_fault_features(packets: DataFrame) -> DataFrame:
    """Build a `_FAULT_FEATURES` vector per sensor id, with noise centered by sensor type."""
    steps = "transform(entries, (e, i) -> abs(double(e.vals[0]) - get(entries, i - 1).vals[0]))"
    enriched_packets = packets.selectExpr(
        "*",
        f"{steps} AS step",
        "size(entries) AS n_readings",
        "rtime - array_max(entries.time_ms) AS lag_ms",
    )
    samples = explode_samples(enriched_packets, "step").selectExpr(
        "sensor_id",
        "sensor_type",
        f"polled_ms / {DAY_MS} AS day",
        f"if({IS_MEASURED}, v, NULL) AS v",
        f"if({IS_MEASURED}, step, NULL) AS step",
        f"if({IS_MEASURED} AND pos = 0, n_readings, NULL) AS n_readings",
        "if(pos = 0, lag_ms, NULL) AS lag_ms",
    )
    sensors = materialize(
        samples.groupBy("sensor_id").agg(
            F.expr("max_by(xxhash64(sensor_type), nvl2(sensor_type, day, -1)) AS kind"),
            *[F.expr(feature).alias(name) for name, feature in _FAULT_FEATURES.items()],
        )
    )
    noise_by_type = sensors.groupBy("kind").agg(F.avg("noise").alias("usual_noise"))
    sensors = lookup(
        sensors, noise_by_type, Series.of(sensors, ["kind"], ["sensor_id"]), "left"
    )
    # Round away floating-point differences caused by the order of summation.
    features = [
        F.expr(f"round(nanvl(zeroifnull({name}), 0), 6)") for name in _FAULT_FEATURES
    ]
    return sensors.withColumn("noise", F.expr("noise - usual_noise")).select(
        "sensor_id", array_to_vector(F.array(features)).alias("features")
    )


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster gas, heat and drain sensors by daily profile, so they can share time slot schedules.

    A profile is a sensor's six four-hour means, standardized so that only the shape matters.
    """
    readings = Tables(spark, data_dir).packet_log(sectors.BANDED).readings()
    buckets = range(PROFILE_PARTS)
    profiles = materialize(
        readings.groupBy(
            *SENSOR_KEY,
            time_of_day_bucket("time_ms", DAY_MS // PROFILE_PARTS).alias("part"),
        )
        .agg(F.avg("v").alias("mean"))
        .groupBy(*SENSOR_KEY)
        .agg(
            F.array(
                [F.expr(f"max(if(part = {i}, mean, NULL))") for i in buckets]
            ).alias("means"),
            F.avg("mean").alias("centre"),
            F.stddev_pop("mean").alias("scale"),
            F.count("*").alias("n_parts"),
        )
        .where(f"n_parts = {PROFILE_PARTS} AND array_min(means) < array_max(means)")
        .selectExpr(
            *SENSOR_KEY, "transform(means, mean -> (mean - centre) / scale) AS profile"
        )
        .withColumn("features", array_to_vector("profile"))
    )
    clustered = _assign_clusters(profiles)
    # Recompute the centroids, since the model's lag one iteration behind its assignments.
    # There is one row per cluster, so the table is small enough to broadcast.
    centroids = clustered.groupBy("cluster_no").agg(
        F.array([F.expr(f"avg(profile[{i}])") for i in buckets]).alias("mean")
    )
    squared_distance = " + ".join(f"pow(profile[{i}] - mean[{i}], 2)" for i in buckets)
    return clustered.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *SENSOR_KEY, "profile", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add ``cluster_no`` from the best of several k-means runs, as one often merges clusters."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    k_means = partial(
        KMeans, k=PROFILE_CLUSTERS, predictionCol="cluster_no", maxIter=100
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, profiles) for seed in range(CLUSTERING_STARTS)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    # Costs of identical clusterings differ by floating-point error; break ties by taking the first.
    costs = [model.summary.trainingCost for model in models]
    best_model = next(
        model for model, cost in zip(models, costs) if math.isclose(cost, min(costs))
    )
    return best_model.transform(profiles)


def hourly_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each gas, heat and drain sensor's hourly means for the last day, with the actuals.

    The model is a seasonal median of previous days' hourly means around the same time of day.
    Unlike a mean, it is robust to the outliers that the thresholds are meant to detect.
    """
    tables = Tables(spark, data_dir)
    cutoff_ms = (
        tables.read("packets").agg(F.max(floor_to("polled_ms", DAY_MS))).scalar()
    )
    hourly_means = materialize(
        tables.packet_log(sectors.BANDED)
        .readings()
        .groupBy(*SENSOR_KEY, floor_to("time_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.avg("v").alias("actual"))
        .withColumn("cut_ms", cutoff_ms)
    )
    training = hourly_means.where("hour_ms < cut_ms")
    last_day = (
        f"explode(sequence(cut_ms, cut_ms + {DAY_MS - HOUR_MS}, {HOUR_MS})) AS hour_ms"
    )
    forecast_hours = (
        training.groupBy(*SENSOR_KEY, "cut_ms")
        .agg(
            F.avg("actual").alias("overall"),
            F.expr("count(*) >= 24 AND min(actual) < max(actual) AS qualifies"),
        )
        .where("qualifies")
        .selectExpr(*SENSOR_KEY, last_day, "overall")
    )
    radius_ms = FORECAST_RADIUS_HOURS * HOUR_MS
    shifts = f"explode(sequence(-{radius_ms}, {radius_ms}, {HOUR_MS})) AS shift_ms"
    seasonal_medians = (
        training.selectExpr("*", shifts)
        .groupBy(
            *SENSOR_KEY,
            F.expr(f"cut_ms + pmod(hour_ms + shift_ms, {DAY_MS}) AS hour_ms"),
        )
        .agg(F.median("actual").alias("seasonal"))
    )
    join_keys = [*SENSOR_KEY, "hour_ms"]
    return (
        forecast_hours.join(seasonal_medians, join_keys, "left")
        .join(hourly_means, join_keys, "left")
        .selectExpr(*join_keys, "actual", "coalesce(seasonal, overall) AS forecast")
    )
