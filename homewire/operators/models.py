"""Learned reports on device traffic, trained and applied with Spark MLlib.

* ``offline_risk``: which devices will report an offline availability the next day, from a
  day's traffic of each device (logistic regression, trained on earlier days, scored on
  later ones).
* ``device_kinds``: the kind (plug, bulb, sensor) of unregistered devices from the keys and
  value types they report, learned from registered devices whose display name states the kind.
* ``reading_anomalies``: per device kind and field, robust centre and spread of readings in a
  training period; later readings far from them are flagged.

Features are built with partial aggregates per device (and day), so a device sending a
large share of all messages contributes one feature row, never one task full of messages.
Training data is one row per device (and day); only model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions.columns import with_once
from homewire.session import bounded_broadcast, materialize

# Words in registry display names that state a device's kind, grouped into the three kinds.
KIND_WORDS = {
    "plug": ("plug", "switch", "relay", "socket", "outlet"),
    "bulb": ("bulb", "light", "lamp"),
    "sensor": ("climate", "motion", "contact", "button", "thermostat", "sensor", "meter", "tmp", "leak", "smoke"),
}
KINDS = ("plug", "bulb", "sensor")


def availability_word(online: Column) -> Column:
    """Lower-case availability word of a report: the text, or a JSON object's top-level
    'state' string, e.g. 'online', 'offline'."""
    doc = P.strict_json(online)
    return F.lower(F.coalesce(P.top_level_string(doc, "state"), online))


def training_cutoff(days: DataFrame, share: float = 0.7) -> dt.date:
    """The day splitting a period into training (before) and evaluation (on or after).

    Without any day, the last day there is: nothing is left to evaluate."""
    row = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if row.hi is None:
        return dt.date.max
    span = (row.hi - row.lo).days
    return row.lo + dt.timedelta(days=max(1, int(span * share)))


# Offline risk.

def daily_features(docs: DataFrame) -> DataFrame:
    """One row per (device, UTC day) with traffic features and whether it reported offline.

    ``docs`` are decoded events with their documents, each captured message once.  The two readings
    that count are taken from the documents, so that the log is decoded once."""
    link, battery = (
        P.number_value(F.try_variant_get("doc", f"{P.WRAPPED}.{field}", "variant")) for field in ("linkquality", "battery")
    )
    events = with_once(docs.select("ts", "device", "kind", "online", "doc"), link=link, battery=battery).drop("doc")
    e = events.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    e = with_once(e, word=availability_word(F.col("online")))
    word = F.col("word")
    return e.groupBy("device", "day").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("kind") == "state").alias("n_state"),
        F.count_if(F.col("kind") == "availability").alias("n_avail"),
        F.count_if(word == "offline").alias("n_offline"),
        F.count_if((F.col("kind") == "availability") & (word != "online") & (word != "offline")).alias("n_odd_avail"),
        F.avg("link").alias("avg_link"),
        F.min("link").alias("min_link"),
        F.min("battery").alias("min_battery"),
    )


FEATURES = ["n_events", "n_state", "n_avail", "n_offline", "n_odd_avail", "offline_today",
            "avg_link", "min_link", "min_battery", "has_link", "has_battery"]


def offline_risk(docs: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Per (device, day) after the training period: probability that the device reports
    offline on the next day, the observed outcome (NULL for the last day) and the held-out
    area under the ROC curve of the model.  Empty when no day can be learned from."""
    f = materialize(daily_features(docs))
    nxt = f.select("device", F.date_sub("day", 1).alias("day"), (F.col("n_offline") > 0).alias("offline_next_day"))
    last_day = f.select(F.max("day")).scalar()
    data = (
        f.join(nxt, on=["device", "day"], how="left")
        .withColumn(
            "offline_next_day",
            F.when(F.col("day") < last_day, F.coalesce(F.col("offline_next_day"), F.lit(False))),
        )
        .withColumn("offline_today", (F.col("n_offline") > 0).cast("double"))
        .withColumn("has_link", F.col("avg_link").isNotNull().cast("double"))
        .withColumn("has_battery", F.col("min_battery").isNotNull().cast("double"))
        .fillna(0.0, subset=["avg_link", "min_link", "min_battery"])
    )
    for c in FEATURES:
        data = data.withColumn(c, F.col(c).cast("double"))
    cutoff = training_cutoff(data.select("day"), train_share)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw_features").transform(data)
    train = assembled.where((F.col("day") < F.lit(cutoff)) & F.col("offline_next_day").isNotNull()).withColumn(
        "label", F.col("offline_next_day").cast("double")
    )
    if train.isEmpty():
        return f.sparkSession.createDataFrame(
            [], "device string, day date, p_offline_next_day double, offline_next_day boolean, holdout_auc double"
        )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=50, regParam=0.01, tol=1e-4).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assembled.where(F.col("day") >= F.lit(cutoff))))
    scored = scored.withColumn("p_offline_next_day", vector_to_array("probability")[1]).withColumn(
        "label", F.col("offline_next_day").cast("double")
    )
    known = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(known) \
        if known.select("label").distinct().count() == 2 else None
    return scored.select(
        "device", "day", "p_offline_next_day", "offline_next_day",
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


# Device kinds.

def kind_from_name(name: Column) -> Column:
    """The kind a display name states, or NULL."""
    words = F.lower(name)
    out = F.lit(None).cast("string")
    for kind in reversed(KINDS):
        pattern = r"\b(" + "|".join(KIND_WORDS[kind]) + r")\b"
        out = F.when(words.rlike(pattern), F.lit(kind)).otherwise(out)
    return out


def key_profiles(members: DataFrame, dims: int = 256) -> DataFrame:
    """Per device: a dense vector of how often each hashed token (top-level key, and key with
    its JSON kind) appears per state report, plus the report count.

    ``members`` comes from ``readings.reported_members``.  Keys and kinds are counted with one
    partial aggregate per device, and everything else is made from these few counts; the
    per-device list that builds the vector holds one entry per slot, not per message.
    """
    counts = materialize(
        members.groupBy("device", "key", "value_type").agg(F.count("*").alias("c"), F.count_if("is_first").alias("n_first")),
        "member_counts",
    )
    n = counts.groupBy("device").agg(F.sum("n_first").alias("n_reports"))
    tokens = F.array(F.col("key"), F.concat("key", F.lit(":"), "value_type"))
    slots = counts.where(F.col("key").isNotNull()).select("device", "c", F.explode(tokens).alias("token")).groupBy(
        "device", F.pmod(F.xxhash64("token"), F.lit(dims)).cast("int").alias("slot")
    ).agg(F.sum("c").alias("c"))
    per = slots.groupBy("device").agg(F.map_from_entries(F.collect_list(F.struct("slot", "c"))).alias("m"))
    dense = n.join(per, on="device", how="left").select(
        "device",
        "n_reports",
        F.transform(
            F.sequence(F.lit(0), F.lit(dims - 1)),
            lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double") / F.col("n_reports"),
        ).alias("profile"),
    )
    return dense.withColumn("features", array_to_vector("profile")).drop("profile")


def device_kinds(members: DataFrame, records: DataFrame, dims: int = 256, seed: int = 7) -> DataFrame:
    """Predicted kind of every unregistered reporting device, with the model's confidence,
    its report count and the classifier's accuracy on held-out registered devices.

    ``members`` comes from ``readings.reported_members``; ``records`` is the
    raw registry (any record, valid or not, tells whether a device is registered).  Empty when
    no registered device with a known kind reports.
    """
    profiles = materialize(key_profiles(members, dims))
    labels = records.select(F.col("id").alias("device"), kind_from_name(F.col("name")).alias("kind"))
    labelled = profiles.join(labels.where(F.col("kind").isNotNull()), on="device").withColumn(
        "label", F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("double") - 1
    )
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    if train.isEmpty():
        return members.sparkSession.createDataFrame(
            [], "device string, kind string, confidence double, n_reports bigint, holdout_accuracy double"
        )
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01).fit(train)
    t = model.transform(test)
    accuracy = t.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    unregistered = profiles.join(records.select(F.col("id").alias("device")), on="device", how="left_anti")
    p = model.transform(unregistered)
    names = F.array(*[F.lit(k) for k in KINDS])
    return p.select(
        "device",
        names[F.col("prediction").cast("int")].alias("kind"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "n_reports",
        F.lit(accuracy).cast("double").alias("holdout_accuracy"),
    )


# Reading anomalies.

def reading_anomalies(
    readings: DataFrame, kinds: DataFrame, cutoff: dt.date, threshold: float = 8.0
) -> DataFrame:
    """Score readings from ``cutoff`` on against their kind's normal range before it.

    ``kinds`` maps device to kind (one row per device); it is broadcast when its size allows, so that
    the readings of a busy device never meet in one join task.  Per (kind, field), the training period gives the median
    and a robust spread (interquartile range / 1.349, or the standard deviation when that is
    0).  A later reading scores |value - median| / spread and is an anomaly above
    ``threshold``.  Readings of devices without a kind use the kind 'unknown'.
    """
    r = readings.where(F.col("ts").isNotNull()).join(bounded_broadcast(kinds), on="device", how="left").withColumn(
        "kind", F.coalesce(F.col("kind"), F.lit("unknown"))
    )
    train = r.where(F.to_date("ts") < F.lit(cutoff))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000)
    stats = train.groupBy("kind", "field").agg(q.alias("q"), F.stddev_samp("value").alias("sd"), F.count("*").alias("n_train"))
    stats = stats.select(
        "kind", "field", "n_train",
        F.col("q")[1].alias("median"),
        F.when((F.col("q")[2] - F.col("q")[0]) > 0, (F.col("q")[2] - F.col("q")[0]) / F.lit(1.349))
        .when(F.col("sd") > 0, F.col("sd")).alias("spread"),
    )
    later = r.where(F.to_date("ts") >= F.lit(cutoff))
    j = later.join(bounded_broadcast(materialize(stats, "reading_profiles")), on=["kind", "field"], how="left")
    score = F.abs(F.col("value") - F.col("median")) / F.col("spread")
    return j.select(
        "seq", "ts", "device", "kind", "field", "value", "median", "spread",
        score.alias("score"), F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
