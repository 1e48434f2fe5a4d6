"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters and digits that stand for letters.  The
lexicon holds stems, which match at the start of a word, so inflected forms count too.
Exceptions are words or phrases that hold a stem but are harmless.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from editpulse.llm.storage import free_prefix, stored

#: Labelled texts of each class to learn from.
TRAINING_ROWS = 4000

#: Letters and digits that pass for Latin letters: Cyrillic, Greek, then digits and signs.
LOOKS_LIKE = {
    "а": "a", "в": "b", "с": "c", "е": "e", "і": "i", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}

STEM_LENGTHS = range(3, 13)
#: A stem must be in so many toxic texts, and in this share of them, and so many times likelier there.
LEAST_TEXTS = 5
LEAST_SHARE = 0.012
LEAST_LIFT = 15.0
#: A text's weight is divided by (1 + words / NORM_WORDS) to the power NORM_POWER.
NORM_WORDS = 500
NORM_POWER = 0.25


def fold(text: Column) -> Column:
    """Lower case, with look-alikes replaced; null becomes empty."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), "".join(LOOKS_LIKE), "".join(LOOKS_LIKE.values()))


@dataclass(frozen=True)
class Lexicon:
    """Stems with weights, harmless words or phrases (folded), and the weight that scores one half."""

    stems: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    middle: float = 1.0


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.stems:
        found.add_word(stem, (len(stem), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def text_weight(folded: str, lexicon: Lexicon) -> float:
    """Sum of the weights of all stems that begin a word and are not part of an exception."""
    hits, harmless = [], []
    for last, (length, weight) in _automaton(lexicon).iter(folded):
        start, end = last + 1 - length, last + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight is not None:
            hits.append((start, weight))
        elif end == len(folded) or not folded[end].isalnum():
            harmless.append((start, end))
    return sum(w for at, w in hits if not any(a <= at < b for a, b in harmless))


def lexicon_weight(text: Column, lexicon: Lexicon) -> Column:
    """Weight of the lexicon's matches in ``text``, normalised by the text's length."""
    if not lexicon.stems:
        return F.lit(0.0)

    @F.arrow_udf(DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([text_weight(t.as_py(), lexicon) for t in texts], pa.float64())

    words = F.length(text) / 6
    return weigh(fold(text)) / F.pow(1 + F.coalesce(words, F.lit(0)) / NORM_WORDS, F.lit(NORM_POWER))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for every text; all rows and other columns stay.  An empty text scores 0."""
    weight = f"{free_prefix(docs)}weight"
    weighed = docs.withColumn(weight, lexicon_weight(F.col(text), lexicon))
    return weighed.withColumn(into, F.col(weight) / (F.col(weight) + lexicon.middle)).drop(weight)


def choose_stems(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Stems and weights from prefixes with their counts in toxic and clean texts.

    Of the prefixes that mark toxic texts the shortest are taken, then lengthened as long
    as nearly all of their matches go on the same way: ``idio`` becomes ``idiot``.
    """
    def lift(prefix: str) -> float:
        bad, good = counts[prefix]
        return (bad + 0.5) / (toxic + 1) / ((good + 0.5) / (clean + 1))

    least = max(LEAST_TEXTS, LEAST_SHARE * toxic)
    telling = {p for p, (bad, _) in counts.items() if bad >= least and lift(p) >= LEAST_LIFT}
    longer: dict[str, list[str]] = {}
    for prefix in telling:
        longer.setdefault(prefix[:-1], []).append(prefix)
    stems = {}
    for prefix in sorted(telling, key=len):
        if prefix[:-1] in telling:
            continue
        while (best := max(longer.get(prefix, []), key=lambda p: counts[p][0], default=None)) and \
                counts[best][0] >= 0.97 * counts[prefix][0]:
            prefix = best
        stems[prefix] = math.log(lift(prefix))
    return stems


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn stems, weights and harmless words from ``text`` and ``label`` (1.0 is toxic).

    Without toxic or clean rows the lexicon is empty and every text scores 0.
    """
    rows = stored(labelled.select("label", fold(F.col("text")).alias("text")).distinct(), "toxicity-sample")
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon((), exceptions)
    words = rows.select("label", F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))).alias("word"))
    per_word = stored(words.where(F.length("word") >= STEM_LENGTHS.start).groupBy("word").agg(
        F.sum("label").cast("long").alias("toxic"), F.sum(1 - F.col("label")).cast("long").alias("clean")), "toxicity-words")
    lengths = F.sequence(F.lit(STEM_LENGTHS.start), F.least(F.length("word"), F.lit(STEM_LENGTHS.stop - 1)))
    prefixes = (per_word.select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
                                .alias("prefix"))
                .groupBy("prefix").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * sizes[0.0] > F.col("clean") * sizes[1.0])))
    counts = {row["prefix"]: (row["toxic"], row["clean"]) for row in prefixes.toLocalIterator()}
    stems = choose_stems(counts, sizes[1.0], sizes[0.0])
    starts = F.lit(False)
    for stem in stems:
        starts = starts | F.col("word").startswith(stem)
    harmless = per_word.where(starts & (F.col("clean") > F.col("toxic"))).select("word")
    lexicon = Lexicon(tuple(sorted(stems.items())), (*exceptions, *sorted(row["word"] for row in harmless.toLocalIterator())))
    weights = rows.select("label", lexicon_weight(F.col("text"), lexicon).alias("w")).toPandas().sort_values("w", ascending=False)
    # the cut between two weights at which most rows, both classes counting alike, fall on their side
    gain = (weights.label / sizes[1.0] - (1 - weights.label) / sizes[0.0]).cumsum()
    distinct = weights.w.ne(weights.w.shift(-1))
    best = gain[distinct].idxmax()
    cut = weights.w[best]
    below = weights.w[weights.w < cut].max() if (weights.w < cut).any() else 0.0
    return Lexicon(lexicon.stems, lexicon.exceptions, max((cut + below) / 2, 1e-6))
