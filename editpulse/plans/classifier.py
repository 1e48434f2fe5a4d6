"""Scoring users as likely bots from their editing behaviour.

The feed's bot flag is usually right but sometimes missing or flipped.  A
logistic regression learns the flag from behaviour (how many edits a user
makes per session and per day, at which hours, how long sessions last, how
often edits are minor or new pages) and scores every user; users whose
score disagrees with their flag are the ones to review.

Features are per-user aggregates built with the same skew-safe session
cells as the summaries, so a bot holding a large share of all edits is
spread over many tasks.  Training is Spark MLlib's distributed logistic
regression on users with a deterministic hash split: 80% train, 20% held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import run_folder
from editpulse.functions.time import MS_PER_HOUR, floor_to
from editpulse.operators import sessions as ses
from editpulse.plans.common import Tables

FEATURES = [
    "log_edits", "log_sessions", "edits_per_session", "log_session_minutes",
    "log_edits_per_day", "active_hour_share", "late_hour_share",
    "minor_share", "new_share", "talk_share", "log_mean_abs_bytes",
]

#: Share of users (by hash of the name) kept out of training to measure accuracy.
HOLDOUT_PERCENT = 20


def user_features(edits: DataFrame) -> DataFrame:
    """Per-user behaviour features and ``label``, the majority of the bot flag."""
    flags = {"is_bot": "flag_share", "is_minor": "minor_share", "is_new": "new_share", "is_talk": "talk_share"}
    per_hour = (edits.groupBy("user", floor_to("ts_ms", MS_PER_HOUR).alias("hour"))
                .agg(F.count(F.lit(1)).alias("edits"),
                     *[F.sum(F.col(flag).cast("double")).alias(flag) for flag in flags],
                     F.sum(F.abs(F.col("byte_diff").cast("double"))).alias("abs_bytes")))
    hour = F.timestamp_millis("hour")
    late = F.when(F.hour(hour) >= 20, F.col("edits")).otherwise(0)
    per_user = (per_hour.groupBy("user", F.to_date(hour).alias("day"))
                .agg(*[F.sum(c).alias(c) for c in ("edits", *flags, "abs_bytes")],
                     F.sum(late).alias("late"), F.count(F.lit(1)).alias("hours"))
                .groupBy("user")
                .agg(F.sum("edits").alias("edits"),
                     *[(F.sum(flag) / F.sum("edits")).alias(share) for flag, share in flags.items()],
                     (F.sum("abs_bytes") / F.sum("edits")).alias("mean_abs_bytes"),
                     (F.sum("late") / F.sum("edits")).alias("late_hour_share"),
                     F.sum("hours").alias("active_hours"), F.count(F.lit(1)).alias("active_days")))
    sessions = (ses.session_totals(edits, 60)
                .groupBy("user")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.avg((F.col("last_ms") - F.col("start_ms")) / 60000.0).alias("session_minutes")))
    joined = per_user.join(sessions, "user")
    return joined.select(
        "user", "edits", "flag_share",
        (F.col("flag_share") > 0.5).cast("double").alias("label"),
        F.log1p("edits").alias("log_edits"),
        F.log1p("sessions").alias("log_sessions"),
        (F.col("edits") / F.col("sessions")).alias("edits_per_session"),
        F.log1p("session_minutes").alias("log_session_minutes"),
        F.log1p(F.col("edits") / F.col("active_days")).alias("log_edits_per_day"),
        (F.col("active_hours") / (F.col("active_days") * 24.0)).alias("active_hour_share"),
        "late_hour_share", "minor_share", "new_share", "talk_share",
        F.log1p("mean_abs_bytes").alias("log_mean_abs_bytes"))


def is_holdout(user_col: str = "user"):
    """Deterministic split of users: the held-out share by hash of the name."""
    return F.pmod(F.xxhash64(user_col), F.lit(100)) < HOLDOUT_PERCENT


def fit_bot_model(features: DataFrame):
    """Scale the features and fit a logistic regression to the flag majority."""
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return stages.fit(features.where(~is_holdout()))


def score_users(model, features: DataFrame) -> DataFrame:
    """Every user with the model's bot probability and whether it contradicts the flag."""
    scored = model.transform(features)
    return scored.select(
        "user", "edits", "flag_share",
        vector_to_array("probability")[1].alias("bot_score"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
        (F.col("prediction") != F.col("label")).alias("disagrees_with_flag"),
        is_holdout().alias("held_out"))


def bot_account_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot scores of every user of the large-list channels, learned from the feed's flag."""
    edits = Tables(spark, tables_dir).session_edits(
        dedupe=True, columns=("seq", "ts_ms", "user", "byte_diff", "is_bot", "is_minor", "is_new", "is_talk"))
    features = user_features(edits).na.fill(0.0, subset=FEATURES).cache()
    # a fitted model holds its training summary and with it the session, which tasks cannot receive
    path = run_folder(spark, "bot-model") + "/model"
    fit_bot_model(features).write().save(path)
    return score_users(PipelineModel.load(path), features)
