"""Quotation linking: replies joined to the messages they quote, and freed of the quotes.

A quoted line starts with one ``>`` for each level.  Lines are compared by the
hash of their normalised form within a thread, each with the latest earlier
message that says it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.tables import checkpointed

MARKS = r"^\s{0,3}(?:>\s?)+"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def normalised(line: Column) -> Column:
    """A line without quote marks, case and differences in white space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def reply_links(messages: DataFrame) -> DataFrame:
    """``(thread, message, parent)``: the earlier message that a message answers.

    Quotes of the outermost level decide, deeper ones only where these lead
    nowhere.  Of several quoted messages the one with most lines is answered,
    then the latest.
    """
    line = F.explode(F.split("text", r"\r?\n")).alias("line")
    lines = (
        messages.select("thread", "message", line)
        .select("thread", "message", F.xxhash64(normalised(F.col("line"))).alias("hash"), quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("said"))
        .where("said != ''").groupBy("thread", "message", "hash").agg(F.min("level").alias("level"))
    )
    earlier = Window.partitionBy("thread", "hash").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    said_by = F.last(F.when(F.col("level") == 0, F.col("message")), ignorenulls=True).over(earlier)
    return (
        lines.withColumn("parent", said_by).where("level > 0 and parent is not null")
        .groupBy("thread", "message", "level", "parent").count()
        .groupBy("thread", "message")
        .agg(F.max_by("parent", F.struct(-F.col("level"), "count", "parent")).alias("parent"))
    )


def with_roots(links: DataFrame) -> DataFrame:
    """``links`` with the message that began the exchange and the number of replies up to it.

    Each pass doubles the number of replies that are followed.
    """
    found = links.withColumns({"root": F.col("parent"), "depth": F.lit(1)})
    while True:
        found = checkpointed(found)
        above = found.select("thread", F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        if found.join(above, ["thread", "root"], "left_semi").isEmpty():
            return found
        found = found.join(above, ["thread", "root"], "left").select(
            "thread", "message", "parent", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )


def conversations(messages: DataFrame) -> DataFrame:
    """``(thread, root, message, parent, depth, role, text)`` of ``messages`` (thread, message, role, text).

    ``message`` is a whole number in the order of sending, so sorted by thread,
    root and message every reply follows what it answers.  ``text`` is without
    quoted lines and surrounding white space.  A message that answers none is
    its own root.  Repeated rows and null texts stay; rows with a null thread
    or message link to nothing.
    """
    messages = messages.select("thread", "message", "role", F.col("text").cast("string").alias("text"))
    placed = with_roots(reply_links(messages.where("thread is not null and message is not null")))
    own = F.filter(F.split("text", r"\r?\n"), lambda line: quote_level(line) == 0)
    text = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    return messages.join(placed, ["thread", "message"], "left").select(
        "thread", F.coalesce("root", "message").alias("root"), "message", "parent",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", text.alias("text"),
    )
