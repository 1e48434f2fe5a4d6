"""Quality scores from a sparse ensemble of rules, compiled into Spark column expressions.

Small trees are grown on statistics of labelled texts.  Every path from a root is a rule,
a conjunction of comparisons.  A logistic regression with a lasso penalty weighs the rules
and drops most of them; the rest become one expression that scores any number of texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.storage import free_prefix, stored

#: Labelled texts of each class to learn from.
TRAINING_ROWS = 4000

TREES = 12
DEPTH = 3
PENALTY = 0.002

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
CHARACTERS = {"upper": UPPER, "symbol": "#*$%&<>", "bar": "|", "exclamation": "!", "digit": "0123456789",
              "punctuation": ".,;:?"}


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, "[ \\t-\\r]+")
    lines = F.split(text, "\n")
    n_chars, n_words = F.length(text), F.size(words)
    per_char = {f"{name}_share": F.length(F.translate(text, marks, "")) for name, marks in CHARACTERS.items()}
    return {
        "log_words": F.log1p(n_words.cast("double")),
        "word_length": n_chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        **{name: F.when(n_chars > 0, 1 - left / n_chars).otherwise(0.0) for name, left in per_char.items()},
    }


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` hold: (statistic, whether it must be above, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self, values: dict[str, Column]) -> Column:
        return reduce(lambda a, b: a & b, [values[name] > limit if above else values[name] <= limit
                                           for name, above, limit in self.tests])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, values: dict[str, Column]) -> Column:
        total = reduce(lambda a, b: a + b, [F.when(rule.column(values), weight).otherwise(0.0)
                                            for rule, weight in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str, names: list[str]) -> list[Rule]:
    """Every path that starts at a root of the described trees, as a rule; each rule once."""
    rules, path = {}, []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if test:
            depth = len(test[1]) - 4
            path = [*path[:depth], (names[int(test[2])], test[3] == ">", float(test[4]))]
            rules[Rule(tuple(sorted(path)))] = None
    return list(rules)


def fit_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY,
              seed: int = 7) -> RuleModel:
    """Learn from ``text`` and ``label`` (0.0 or 1.0).

    With one class only, or no rows, the model has no rules and gives that class's
    share, or one half.
    """
    values = statistics(F.col("text"))
    names = list(values)
    rows = stored(labelled.select("label", *[column.alias(name) for name, column in values.items()]), "rule-statistics")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0.0: -10.0, 1.0: 10.0}.get(next(iter(counts), None), 0.0), {})
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7,
                                    featureSubsetStrategy="0.6").fit(assembled)
    rules = tree_paths(forest.toDebugString, names)
    if not rules:
        return RuleModel(0.0, {})
    columns = {name: F.col(name) for name in names}
    tested = rows.select("label", F.array(*[rule.column(columns).cast("double") for rule in rules]).alias("tests"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    fitted = lasso.fit(tested.select("label", array_to_vector("tests").alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of every text; all rows and other columns stay."""
    values = statistics(F.col(text))
    mark = f"{free_prefix(docs)}statistics"
    held = docs.withColumn(mark, F.struct(*[column.alias(name) for name, column in values.items()]))
    return held.withColumn(into, model.score({name: F.col(mark)[name] for name in values})).drop(mark)
