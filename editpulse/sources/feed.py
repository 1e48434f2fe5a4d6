"""Decoding captured feed lines into typed edits.

A feed line reads ``[[title]] flags url * user * (±delta) comment``.  The
grammar is a parameter; the default below has six groups: title, flags
(unused), url, user, byte delta and comment.  Lazy groups take the shortest
text that lets the whole line match, tried left to right, which is how
Java's backtracking matcher resolves them.  The pattern ends in ``\\z`` so
that a trailing line break cannot be skipped, and ``.`` never matches a
line break, so a line must match as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default feed line grammar: title, flags, url, user, byte delta, comment.
FEED_LINE_PATTERN = r"^\[\[(.+?)\]\] (\S*) (\S+) \* (.+?) \* \(([+-]?\d+)\) ?(.*)\z"

#: Group numbers of the default grammar.
GROUPS = {"title": 1, "flags": 2, "url": 3, "user": 4, "delta": 5, "comment": 6}

OK = "ok"
NO_MATCH = "no_match"
DELTA_OUT_OF_RANGE = "delta_out_of_range"


#: Separator placed between the groups of one match; lines holding it take the slow path.
_SEP = "\u0000"


def match_groups(line: Column, pattern: str = FEED_LINE_PATTERN) -> Column:
    """The groups of the whole-line match as an array, or null when the line does not match.

    One regex evaluation does both: the match is replaced by its groups
    joined with a NUL character, so the rewritten text holds a NUL exactly
    when the line matched.  A line that itself holds a NUL takes the slow
    path (match test, then one extraction per group); the result is the
    same for every line.
    """
    count = max(GROUPS.values())
    template = _SEP.join(f"${i}" for i in range(1, count + 1))
    fast = F.transform(
        F.array(F.regexp_replace(line, pattern, template)),
        lambda rewritten: F.when(F.instr(rewritten, _SEP) > 0, F.split(rewritten, "\\x00", -1)))[0]
    slow = F.when(F.coalesce(line.rlike(pattern), F.lit(False)),
                  F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, count + 1)]))
    return F.when(F.instr(line, _SEP) == 0, fast).otherwise(slow)


def parse_feed_lines(lines: DataFrame, pattern: str = FEED_LINE_PATTERN,
                     line_col: str = "line") -> DataFrame:
    """Add the decoded fields and ``outcome`` to each line.

    ``outcome`` is ``ok``, ``no_match`` (the line does not follow the
    grammar) or ``delta_out_of_range`` (the delta does not fit 32 bits).
    Decoded columns are ``title``, ``user``, ``byte_diff``, ``summary`` and
    ``diff_url``; they are null unless the outcome is ``ok``.
    """
    line = F.col(line_col)

    def group(name: str) -> Column:
        return F.col("_g")[GROUPS[name] - 1]

    delta = F.expr("try_cast(_delta AS INT)")
    parsed = (lines
              .withColumn("_g", match_groups(line, pattern))
              .withColumn("_delta", group("delta")))
    outcome = (F.when(F.col("_g").isNull(), F.lit(NO_MATCH))
               .when(delta.isNull(), F.lit(DELTA_OUT_OF_RANGE))
               .otherwise(F.lit(OK)))
    ok = F.col("outcome") == F.lit(OK)
    return (parsed
            .withColumn("outcome", outcome)
            .withColumn("title", F.when(ok, group("title")))
            .withColumn("user", F.when(ok, group("user")))
            .withColumn("byte_diff", F.when(ok, delta))
            .withColumn("summary", F.when(ok, group("comment")))
            .withColumn("diff_url", F.when(ok, group("url")))
            .drop("_g", "_delta"))


DECODED_COLUMNS = ["seq", "ts_ms", "channel", "title", "user", "byte_diff", "summary", "diff_url"]


def decode_feed(lines: DataFrame, pattern: str = FEED_LINE_PATTERN) -> DataFrame:
    """Typed edits from feed lines; lines that do not decode are skipped."""
    parsed = parse_feed_lines(lines, pattern)
    return parsed.where(F.col("outcome") == F.lit(OK)).select(*DECODED_COLUMNS)


def split_feed(lines: DataFrame, pattern: str = FEED_LINE_PATTERN) -> tuple[DataFrame, DataFrame]:
    """Decoded edits and the quarantine of other lines with ``seq``, ``reason`` and the line."""
    parsed = parse_feed_lines(lines, pattern)
    edits = parsed.where(F.col("outcome") == F.lit(OK)).select(*DECODED_COLUMNS)
    quarantine = parsed.where(F.col("outcome") != F.lit(OK)).select(
        "seq", "ts_ms", "channel", F.col("outcome").alias("reason"), "line")
    return edits, quarantine
