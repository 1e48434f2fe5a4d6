"""A read-back message is exactly one complete JSON object; the messages here are made up."""

import pytest

from pyspark.sql import functions as F

from editpulse.functions.decode import edits_from_json
from editpulse.functions.users import fold_name
from editpulse.plans.topics import json_object


@pytest.mark.parametrize("value, whole", [
    ('{"a":1}', True), ('{"a":1}\n', True), (' {"a":"}"} ', True), ('{}', True),
    ('{"a":1}{"b":2}', False), ('{"a":1} junk }', False), ('{"a":1},{"b":2}', False), ('{"a":1},9', False),
    ('{"a":1', False), ('[1]', False), ('1', False), ('', False), (None, False)])
def test_only_one_object_counts(spark, value, whole):
    row = spark.createDataFrame([(value,)], "value string").select(json_object("value").isNotNull()).first()
    assert row[0] is whole


def test_names_fold_letter_by_letter(spark):
    names = spark.createDataFrame([("ΟΔΟΣ ",), ("οδοσ",), ("İx",), ("ix",)], "user string")
    assert [r[0] for r in names.select(fold_name("user")).collect()] == ["οδοσ", "οδοσ", "ix", "ix"]


def test_filters_on_edits_do_not_parse_the_message_again(spark):
    messages = spark.createDataFrame([('{"seq":1,"channel":"c","user":"a"}',), ('{"seq":2}',), ("{",)], "value string")
    edits = edits_from_json(messages)
    kept = edits.where((F.col("channel") == "c") & F.col("user").isNotNull() | ~F.col("readable")).select("seq", "value")
    assert {tuple(row) for row in kept.collect()} == {(None, "{"), (1, '{"seq":1,"channel":"c","user":"a"}')}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") == 1
