"""Conversations from messages that quote each other, as mail and forum posts do.

Quoted lines start with `>`, once per level. Each run of lines of one level is a passage. Hashes of
its words, and of each of its longer lines, are joined to the messages that wrote them, which tells
what a message replies to. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written

_MARKS = r"^([ \t]*>)+"
#: Words a line needs to be looked up alone, when only a part of a passage is quoted.
LONG_LINE = 4


def _lines(text: Column) -> Column:
    """The lines of a text with their quote level."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("line"),
        ),
    )


def _normalised(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _passages(lines: Column) -> Column:
    """Level and normalised words of each run of lines of one level."""
    at = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda i: (i == 0) | (F.get(lines, i)["level"] != F.get(lines, i - 1)["level"]),
    )
    whole = F.transform(F.array(at), lambda starts: F.transform(
        starts,
        lambda start, n: F.struct(
            F.get(lines, start)["level"].alias("level"),
            _normalised(
                F.array_join(
                    F.transform(
                        F.slice(lines, start + 1, F.coalesce(F.get(starts, n + 1), F.size(lines)) - start), lambda x: x["line"]
                    ),
                    " ",
                )
            ).alias("words"),
        ),
    ))[0]
    alone = F.filter(
        F.transform(lines, lambda x: F.struct(x["level"].alias("level"), _normalised(x["line"]).alias("words"))),
        lambda x: F.size(F.split(x["words"], " ")) >= LONG_LINE,
    )
    return F.array_distinct(F.filter(F.concat(whole, alone), lambda x: x["words"] != ""))


def _starts(replies: DataFrame) -> DataFrame:
    """(reply, start): where the chain of parents above each reply starts, from its (reply, parent).

    Every round looks up the target of each reply's target, so the steps double in length, and
    replies that have arrived rest. No chain runs in a circle, since parents are sent earlier.
    """
    up = written(replies.select("reply", F.col("parent").alias("start"), F.lit(False).alias("arrived")), "chains")
    while not up.where("not arrived").isEmpty():
        above = up.select(F.col("reply").alias("start"), F.col("start").alias("next"), F.col("arrived").alias("last"))
        moved = up.where("not arrived").join(above, "start", "left").select(
            "reply", F.coalesce("next", "start").alias("start"), F.coalesce("last", F.lit(True)).alias("arrived")
        )
        up = written(up.where("arrived").union(moved), "chains")
    return up.select("reply", "start")


def link_quotes(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """conversation_id, message_id, parent_id, sent and text (without quotes), in reply order.

    `messages` has message_id, sent (anything that sorts; a reply is sent after what it quotes) and
    text. With `scope`, the name of a column, messages only quote others of equal scope. The parent
    is the message that wrote most of the quotes of the lowest level found; of several that wrote
    the same words, the earliest. A conversation is named after the message that starts it. The
    result is sorted by conversation and `sent`, so each message follows its parent. Messages with
    null text, without quotes or with unknown ones start conversations, and so do those with null
    `sent`, which are nobody's parent; repeated rows appear once.
    """
    area = F.col(scope) if scope else F.lit(0)
    parsed = written(
        messages.select("message_id", "sent", area.alias("scope"), _lines(F.col("text")).alias("lines")).distinct(), "messages"
    )
    message = F.struct("sent", "message_id")
    passages = parsed.select(message.alias("message"), "scope", F.explode(_passages(F.col("lines"))).alias("p")).select(
        "message", F.col("p.level"), F.length("p.words").alias("weight"), F.sha2(F.concat_ws("\n", F.col("scope").cast("string"), "p.words"), 256).alias("hash")
    )
    written_by = passages.where("level = 0 and message.sent is not null").groupBy("hash").agg(F.min("message").alias("by"))
    replies = (
        passages.where("level > 0")
        .join(written_by, "hash")
        .where("by.sent < message.sent")
        .groupBy("message", "level", "by")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message")
        .agg(F.max(F.struct(-F.col("level"), "weight", "by")).alias("best"))
        .select(F.col("message").alias("reply"), F.col("best.by").alias("parent"))
    )
    replies = written(replies, "replies")
    links = replies.join(_starts(replies), "reply")
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return (
        parsed.join(links, message == F.col("reply"), "left")
        .select(
            F.when(F.col("start").isNull(), F.col("message_id")).otherwise(F.col("start.message_id")).alias("conversation_id"),
            "message_id",
            F.col("parent.message_id").alias("parent_id"),
            "sent",
            F.btrim(own, F.lit(" \t\n")).alias("text"),
        )
        .orderBy("conversation_id", "sent", "message_id")
    )
