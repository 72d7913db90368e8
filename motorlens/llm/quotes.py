"""Conversations rebuilt from messages that quote each other.

A reply's quoted lines are parsed by their level, the passage of each level is
normalised and hashed, and the hashes are joined to the messages they come
from. Where a reply quotes only parts of a message, or answers between them,
the hashes of its quoted paragraphs and lines are. The result has every
message's own words only, in reply order.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.llm.texts import stored
from motorlens.operators.graph import join_hot

#: Letters and digits that a quoted paragraph or line needs to tell where it comes from.
TELLING = 12
QUOTE = re.compile(r"^\s{0,3}((?:>\s?)+)(.*)$")
#: Lines that mail programs put above a quote.
ATTRIBUTION = re.compile(r"^(?:On|Le|Am|El)\b.{0,200}\b(?:wrote|a écrit|schrieb|escribió)\s?:\s*$|^-{2,}\s?Original Message\s?-{2,}\s*$")


def passages(text: str) -> list[str]:
    """A message's own text, then what it quotes at level one, two and so on. An answer in between ends a quoted paragraph."""
    levels: list[list[str]] = [[]]
    before = 0
    lines = text.split("\n")
    for k, line in enumerate(lines):
        quoted = QUOTE.match(line)
        if not quoted and ATTRIBUTION.match(line) and any(map(QUOTE.match, lines[k + 1 : k + 3])):
            continue
        level = min(quoted[1].count(">"), len(lines)) if quoted else 0
        while len(levels) <= level:
            levels.append([])
        if level != before and level and levels[level]:
            levels[level].append("")
        levels[level].append(quoted[2] if quoted else line)
        before = level
    return ["\n".join(part).strip() for part in levels]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _parsed(texts: pd.Series) -> pd.Series:
    return texts.map(passages)


def _normal(text: Column) -> Column:
    """Without case, white space and punctuation, which quoting and rewrapping change."""
    return F.regexp_replace(F.lower(text), r"[\s\p{Punct}]+", "")


def _parts(text: Column) -> Column:
    """The telling paragraphs and lines of a passage: ``size`` and ``part``, a hash."""
    texts = F.array_distinct(F.transform(F.concat(F.split(text, r"\n\s*\n"), F.split(text, "\n")), _normal))
    return F.transform(F.filter(texts, lambda t: F.length(t) >= TELLING), lambda t: F.struct(
        F.length(t).alias("size"), F.unhex(F.md5(t)).alias("part")))


def _by_parts(keyed: DataFrame, open_replies: DataFrame) -> DataFrame:
    """For replies that quote only parts: the earlier message where the longest part that is known was first said."""
    first = keyed.select("message_id", F.explode("own_parts.part").alias("part")).groupBy("part").agg(F.min("message_id").alias("by_part"))
    asked = open_replies.select("message_id", F.inline("quoted_parts"))
    return join_hot(asked, first, "part", "message_id").filter(F.col("by_part") < F.col("message_id")).groupBy("message_id").agg(
        F.max_by("by_part", F.struct("size", "by_part")).alias("by_part"))


def conversations_from_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message: ``conversation_id``, ``turn``, ``message_id``, ``parent_id`` and its own ``text``.

    A message's parent is the first message (by id) whose own text and quotes
    equal everything it quotes, or else whose own text equals its first quoted
    level, or else that first said the longest paragraph or line quoted there
    (of ``TELLING`` letters at least); it must have a smaller id. A conversation is named by the message
    it begins with, and ``turn`` counts the replies up to it, so ordering by
    turn and id gives reply order. Among originals of equal text the smallest
    id is taken. A NULL text is empty; it is nobody's parent and stands alone
    unless it quotes. Repeated rows stay repeated.
    """
    parsed = messages.select(F.col(id_col).alias("message_id"), _parsed(F.coalesce(F.col(text_col), F.lit(""))).alias("levels"))
    levels = F.transform("levels", _normal)
    chain = lambda start: F.sha2(F.array_join(F.filter(F.slice(levels, start, F.greatest(F.size("levels"), F.lit(1))), lambda x: x != ""), "\x01"), 256)
    own = lambda at: F.sha2(F.try_element_at(levels, F.lit(at)), 256)
    said = F.try_element_at(levels, F.lit(2)) != ""
    keyed = stored(parsed.select(
        "message_id", F.element_at("levels", 1).alias("text"), (F.element_at(levels, 1) != "").alias("has_text"),
        chain(1).alias("all_said"), own(1).alias("own_said"),
        F.when(said, chain(2)).alias("all_quoted"), F.when(said, own(2)).alias("own_quoted"),
        _parts(F.element_at("levels", 1)).alias("own_parts"), _parts(F.try_element_at("levels", F.lit(2))).alias("quoted_parts")), "messages")
    linked = keyed.drop("own_parts")
    for said_by, quoted, name in (("all_said", "all_quoted", "by_all"), ("own_said", "own_quoted", "by_own")):
        first = keyed.filter("has_text").groupBy(F.col(said_by).alias(quoted)).agg(F.min("message_id").alias(name))
        asks = linked.filter(F.col(quoted).isNotNull())
        silent = linked.filter(F.col(quoted).isNull()).withColumn(name, F.lit(None).cast(first.schema[name].dataType))
        linked = join_hot(asks, first, quoted, "message_id", "left").unionByName(silent)
    earlier = lambda name: F.when(F.col(name) < F.col("message_id"), F.col(name))
    linked = stored(linked.select("message_id", "text", "quoted_parts", F.coalesce(earlier("by_all"), earlier("by_own")).alias("parent_id")), "quoted-whole")
    partly = _by_parts(keyed, linked.filter("parent_id is null and size(quoted_parts) > 0"))
    linked = stored(linked.join(partly, "message_id", "left").select(
        "message_id", "text", F.coalesce("parent_id", "by_part").alias("parent_id")), "replies")
    return linked.join(_threads(linked), "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "message_id", "parent_id", "text")


def _threads(replies: DataFrame) -> DataFrame:
    """The first message above each reply, and how far up it is.

    Every round doubles the way looked ahead; replies that have arrived take no part in the next.
    """
    on_way = stored(replies.filter("parent_id is not null").groupBy("message_id").agg(F.min("parent_id").alias("root"))
                    .withColumn("turn", F.lit(1).cast("long")), "threads")
    arrived = on_way.limit(0)
    while True:
        ahead = arrived.unionByName(on_way).select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"))
        asked = ahead.join(on_way.select("root").distinct(), "root", "left_semi")
        moved = stored(join_hot(on_way, asked, "root", "message_id", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.col("next").isNotNull().alias("moved")), "threads")
        arrived, on_way = arrived.unionByName(moved.filter("not moved").drop("moved")), moved.filter("moved").drop("moved")
        if on_way.isEmpty():
            return arrived
