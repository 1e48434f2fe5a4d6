"""Scores, rules, leaks and mixing on small invented texts and on held-out labels."""

import os
import random

import pytest
from pyspark.sql import functions as F

from editpulse.llm import contamination, mixing, queries, repetition, rule_ensemble, toxicity
from tests.llm.conftest import ODD

PASSAGE = "Seven green boats went down the river before anyone in the village had woken up that day"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.97),
                                                 (queries.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, tables, query, label, least):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = query(spark, tables).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right >= least


def test_longest_repeats_equal_brute_force(documents):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(40)))) for i in range(40)]
    for r in repetition.judge(documents(rows)).collect():
        words = r.text.split()
        longest = max((n for n in range(1, len(words)) for i in range(len(words) - n + 1)
                       for j in range(i) if words[i:i + n] == words[j:j + n]), default=0)
        assert r.quality_rules.longest_repeat == longest


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark, documents):
    benchmark = spark.createDataFrame([(9, PASSAGE), (8, None), (7, "short")], "item_id long, text string")
    edited = PASSAGE.upper().replace("GREEN", "GREAN").replace(" RIVER", "\n\nriver,")
    docs = documents([(1, f"Before. {PASSAGE} After."), (2, edited), (3, PASSAGE[:40]), *[(i, t) for i, t in ODD if i != 1 and i != 2 and i != 3]])
    assert {(r.doc_id, r.item_id, r.edits) for r in contamination.leaked_passages(docs, benchmark).collect()} == {(1, 9, 0), (2, 9, 1)}
    assert contamination.drop_leaked(docs, benchmark.limit(0)).count() == docs.count()


def test_short_passages_are_found_unchanged_as_whole_words(spark, documents):
    # made-up questions; the last has no letters
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "Why?"), (3, "猫は何"), (4, "who wrote emma"), (5, "?!")],
                                      "item_id long, text string")
    docs = documents([(1, "It asks: who  wrote EMMA? Nobody"), (2, "who wrote Emmas"), (3, "whys. Oh, why!"), (4, "黒猫は何色"),
                      (5, "who wrote Emna"), (6, "who wrote"), (7, "Emma"), (8, None), (9, "")])
    found = {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in contamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(1, 1, 9, 24, 0), (1, 4, 9, 24, 0), (3, 2, 10, 13, 0), (4, 3, 3, 12, 0)}


def test_toxic_stems_match_folded_words_but_not_exceptions(documents):
    lexicon = toxicity.Lexicon((("scum", 5.0),), ("scumble",), 1.0)
    docs = documents([(1, "What SCUM!"), (2, "5cums"), (3, "to scumble paint"), (4, "discum"), (5, None)])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and scores[3] == scores[4] == scores[5] == 0


def test_copies_follow_the_target_weights_and_repeat(spark, documents):
    docs = documents([(i, "some words") for i in range(3000)]).union(documents([(i, "some words") for i in range(3000, 4000)], "b"))
    rates = mixing.repetition_rates(docs, {"a": 1.0, "b": 1.0})
    mixed = mixing.mix_sources(docs, rates, seed=3)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 2000) < 200 and abs(counts["b"] - 2000) < 200
    assert mixed.exceptAll(mixing.mix_sources(docs, rates, seed=3)).count() == 0


def test_very_small_sources_reach_their_weight(spark, documents):
    docs = documents([(i, "some words") for i in range(19980)]).union(documents([(i, "some words") for i in range(20)], "b"))
    rates = mixing.repetition_rates(docs, {"a": 1.0, "b": 1.0})
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, rates).groupBy("source").count().collect()}
    assert abs(counts["a"] - 10000) < 500 and abs(counts["b"] - 10000) < 500


def test_odd_rows_and_empty_tables(spark, documents):
    one_rule = rule_ensemble.RuleModel(0.5, {rule_ensemble.Rule((("log_words", True, 1.0),)): 1.0})
    for rows in (ODD, []):
        docs = documents(rows)
        assert repetition.judge(docs).count() == len(rows)
        assert rule_ensemble.score_quality(docs, one_rule).where("score between 0 and 1").count() == len(rows)
        assert toxicity.score_toxicity(docs, toxicity.Lexicon(())).where("score = 0").count() == len(rows)
        assert mixing.mix_sources(docs, mixing.repetition_rates(docs)).count() >= 0
        empty = docs.select(F.lit("").alias("text"), F.lit(1.0).alias("label")).limit(0)
        assert rule_ensemble.fit_rules(empty).weights == {} and toxicity.learn_lexicon(empty).stems == ()
