"""Matches of a pattern with their positions and surroundings, as Spark expressions.

The matches and the pieces of text between them come from the same regular
expression; the running length of both gives each match's position, and the
neighbouring pieces its context.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of context on either side of a match.
CONTEXT = 40
#: Lengths are summed in blocks of this many, so that a text full of matches stays cheap.
BLOCK = 512


def matches(text: Column | str, pattern: str) -> Column:
    """All leftmost matches that do not overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def pieces(text: Column | str, pattern: str, found: Column) -> Column:
    """The text before, between and after the matches; NULL without a match."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1))


def running_sums(lengths: Column) -> Column:
    """The sum of all lengths up to and with each one."""
    empty = F.array().cast("array<bigint>")

    def block(at: Column) -> Column:
        before = F.aggregate(F.slice(lengths, F.lit(1), at * BLOCK), F.lit(0).cast("bigint"), lambda a, x: a + x)
        return F.aggregate(
            F.slice(lengths, at * BLOCK + 1, F.lit(BLOCK)),
            F.struct(empty.alias("sums"), before.alias("last")),
            lambda a, x: F.struct(
                F.concat(a["sums"], F.array(a["last"] + x)).alias("sums"), (a["last"] + x).alias("last")
            ),
            lambda a: a["sums"],
        )

    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    return F.flatten(F.transform(blocks, block))


def located(found: Column, between: Column) -> Column:
    """For each match its value, start, end (excluded), and the text before and after it. At least one match is needed."""
    n = F.size(found)
    ahead = F.slice(between, F.lit(1), n)
    ends = running_sums(F.zip_with(ahead, found, lambda p, m: (F.length(p) + F.length(m)).cast("bigint")))
    return F.transform(
        F.arrays_zip(found.alias("value"), ends.alias("end"), ahead.alias("before"), F.slice(between, F.lit(2), n).alias("after")),
        lambda x: F.struct(
            x["value"].alias("value"), (x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"),
            F.right(x["before"], F.lit(CONTEXT)).alias("before"), F.left(x["after"], F.lit(CONTEXT)).alias("after"),
        ),
    )
