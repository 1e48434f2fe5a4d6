"""Mixing sources to target weights by Poisson replication, with DataFrame functions only.

Each source has a mean repetition rate: its target share of the output over its share of
the input.  A document appears as often as a Poisson variable of that mean says, which is
drawn by inverting the distribution at a number hashed from the document and a seed.  So
a rerun, or a retried task, makes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.storage import free_prefix

#: Sources up to which the table of rates, a few hundred bytes a row, is broadcast.
BROADCAST_SOURCES = 20_000

#: Highest mean drawn at once; a higher one is a sum of draws, as exp(-rate) of a large rate is zero.
DRAW_RATE = 64.0


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     size: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row for each source: its bytes and the mean number of copies of its documents.

    ``weights`` gives target shares of the output's bytes; a source that it leaves out gets
    none.  Without it, a source's weight is its bytes to the power ``temperature``, which
    lifts small sources.  The output has ``size`` times the input's bytes.  A null source
    is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double")).alias("n_bytes"))
    if weights is None:
        weight = F.pow("n_bytes", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source") == name, float(share)).otherwise(weight)
    weighted = sizes.withColumn("weight", F.when(F.col("n_bytes") > 0, weight).otherwise(0.0))
    totals = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n_bytes").alias("all_bytes"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    rate = F.coalesce(share * F.try_divide(F.col("all_bytes"), F.col("n_bytes")) * size, F.lit(0.0))
    return weighted.join(F.broadcast(totals)).select("source", "n_bytes", rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Array of P(X <= 0), P(X <= 1), ... up to where the rest is below what a double can tell."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("below"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda so_far, k: F.struct(
        (so_far.p * rate / k).alias("p"),
        F.concat(so_far.below, F.array(F.element_at(so_far.below, -1) + so_far.p * rate / k)).alias("below")),
        lambda done: done.below)


def unit(hashed: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, key: str = "doc_id", text: str = "text",
                source: str = "source", copy: str | None = "copy") -> DataFrame:
    """The mixed and globally shuffled documents: all columns, and the number of each copy from 0 on.

    ``rates`` has ``source`` and ``rate``.  Repeated rows draw the same number of copies.
    Empty texts are drawn at their source's rate like any others.  With ``copy=None`` the
    copies are not numbered; a column that has this name already is replaced.
    """
    own = free_prefix(docs)
    of, draws, steps, hashed, n, order = (own + name for name in ("source", "draws", "steps", "hash", "n", "order"))
    times = F.greatest(F.ceil(F.col("rate") / DRAW_RATE), F.lit(1))
    table = rates.select(F.col("source").alias(of), times.alias(draws), poisson_steps(F.col("rate") / times).alias(steps))
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES

    def drawn_by(draw: Column) -> Column:
        return F.size(F.filter(steps, lambda below: below <= draw))

    more = F.aggregate(F.sequence(F.lit(2).cast("long"), F.col(draws)), F.lit(0),
                       lambda total, i: total + drawn_by(unit(F.xxhash64(hashed, i))))
    drawn = (docs.join(F.broadcast(table) if few else table, F.col(source).eqNullSafe(F.col(of)))
             .withColumn(hashed, F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
             .withColumn(n, drawn_by(unit(F.col(hashed))) + F.when(F.col(draws) > 1, more).otherwise(0))
             .where(F.col(n) > 0).drop(of, draws, steps, hashed))
    number = copy or f"{own}copy"
    copies = (drawn.drop(number).withColumn(number, F.explode(F.sequence(F.lit(0), F.col(n) - 1))).drop(n)
              .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col(number))))
    shuffled = copies.repartition(order).sortWithinPartitions(order).drop(order)
    return shuffled if copy else shuffled.drop(number)
