"""Every column that an operator does not name stays, whatever it is called."""

import pytest
from pyspark.sql import functions as F

from editpulse.llm import contamination, lines, mixing, near_duplicates, repetition, rule_ensemble, substrings, toxicity

OTHERS = ["_n", "_order", "_copy", "_hash", "_source", "_draws", "_steps", "_weight", "_statistics", "_leaks", "_quality_rules", "_doc",
          "_row", "_repeated", "_ranges", "__n", "same", "component", "rate", "row", "id", "place"]

RULE = rule_ensemble.RuleModel(0.5, {rule_ensemble.Rule((("log_words", True, 1.0),)): 1.0})


@pytest.mark.parametrize("operator", [
    lambda docs: mixing.mix_sources(docs, mixing.repetition_rates(docs, size=3.0)),
    lambda docs: mixing.mix_sources(docs, mixing.repetition_rates(docs, size=3.0), copy=None),
    lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon((("scum", 5.0),))),
    lambda docs: rule_ensemble.score_quality(docs, RULE),
    lambda docs: contamination.drop_leaked(docs, docs.selectExpr("1L AS item_id", "'something else entirely' AS text").limit(1)),
    lambda docs: repetition.keep_good(docs, min_words=1),
    lines.remove_repeated_lines, substrings.remove_repeated, near_duplicates.keep_one_of_each])
def test_other_columns_stay(documents, operator):
    docs = documents([(i, f"one line of text {i} and {i * 7}\nwith number {i * i}") for i in range(12)]).drop("_n", "score")
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(OTHERS)])
    rows = operator(docs).collect()
    assert rows
    for row in rows:
        assert [row[name] for name in OTHERS] == list(range(len(OTHERS)))
