"""The bot classifier beats the majority guess on users it never saw."""

from pyspark.sql import functions as F

from editpulse.plans.classifier import bot_account_classifier
from editpulse.plans.jobs import output_counters
from tests.compare import data_dir


def test_held_out_accuracy_beats_majority(spark):
    output_counters(spark, data_dir("sf0.01")).collect()  # leaves observed metrics in the session
    scored = bot_account_classifier(spark, data_dir("sf0.01"))
    held = scored.where("held_out").select(
        (F.col("flag_share") > 0.5).alias("flag"), "predicted_bot").collect()
    assert len(held) > 20
    accuracy = sum(r["flag"] == r["predicted_bot"] for r in held) / len(held)
    flagged = sum(r["flag"] for r in held) / len(held)
    majority = max(flagged, 1 - flagged)
    assert accuracy >= majority
    assert accuracy >= 0.9
    # every user of the kept edits is scored exactly once
    assert scored.groupBy("user").count().where("count > 1").count() == 0
