from __future__ import annotations

from pyspark.sql import functions as F

from rillflow.llm import quotations

# Chat turns made up for this test.
MESSAGES = [
    ("a", 1, "user", "First question\nwith two lines"),
    ("a", 2, "user", "Another   topic"),
    ("a", 3, "bot", "> first question\n> with  two lines\n\nAn answer"),
    ("a", 4, "user", ">> First question\n> An answer\nThanks\n>not said by anyone"),
    ("a", 5, "bot", "  > > first question\n> gone\nLate answer"),
    ("a", 6, "bot", "> another topic\r\n> Thanks\r\nTo the latest"),
    ("b", 7, "user", "> Another topic\nOther thread"),
    ("b", 8, None, None),
    ("b", 8, None, None),
    ("b", 9, "user", ""),
    (None, 1, "user", "> x\nlost"),
    ("c", None, "user", "lost"),
]
EXPECTED = {
    ("a", 1): (1, None, 0, "First question\nwith two lines"),
    ("a", 2): (2, None, 0, "Another   topic"),
    ("a", 3): (1, 1, 1, "An answer"),
    ("a", 4): (1, 3, 2, "Thanks"),
    ("a", 5): (1, 1, 1, "Late answer"),
    ("a", 6): (1, 4, 3, "To the latest"),
    ("b", 7): (7, None, 0, "Other thread"),
    ("b", 8): (8, None, 0, None),
    ("b", 9): (9, None, 0, ""),
    (None, 1): (1, None, 0, "lost"),
    ("c", None): (None, None, 0, "lost"),
}


def test_replies_follow_what_they_quote(spark):
    table = spark.createDataFrame(MESSAGES, "thread string, message long, role string, text string")
    rows = quotations.conversations(table.withColumn("root", F.lit("clash"))).collect()
    assert len(rows) == len(MESSAGES)
    assert {(r.thread, r.message): (r.root, r.parent, r.depth, r.text) for r in rows} == EXPECTED
    assert quotations.conversations(table.limit(0)).collect() == []


def test_long_chain(spark):
    rows = [("t", i, "user", f"> line {i - 1}\nline {i}") for i in range(70)]
    found = quotations.conversations(spark.createDataFrame(rows, "thread string, message long, role string, text string"))
    assert {(r.message, r.root, r.depth) for r in found.collect()} == {(i, 0, i) for i in range(70)}
