"""Change-event envelopes to change rows, and change rows to table state.

An envelope ``{"before", "after", "op", ...}`` expands to ordered change rows:

==========  ====================================
``op``      change rows (``step``, ``kind``, image)
==========  ====================================
``c``/``r`` ``(1, +I, after)``
``u``       ``(0, -U, before)``, ``(1, +U, after)``
``d``       ``(0, -D, before)``
==========  ====================================

A record whose needed image is null or not an object, whose ``op`` is
anything else, or that is not a JSON object gives no rows.

Folding applies the rows in topic order: within a partition by ``offset``
then ``step``.  An id's records share one partition (the record key is the
id), except that an update which changes the id puts the old id's ``-U`` in
the new id's partition; that row applies after the old id's own changes.
The fold is one ``max_by`` per id, a declarative aggregate that Spark
combines map-side, so a key that receives a large share of all events does
not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.rows import select_many, select_where
from rillflow.functions.messages import (
    long_field,
    message_text,
    parse_object,
    parsed_ok,
    string_field,
)

# Images read as objects: string fields keep their compact JSON text in the
# order written, and a repeated field keeps its last value.  A record fails a
# form when an image it reads as an object is something else, so the forms are
# tried in turn; the first that succeeds tells which images are objects.
IMAGE_STRUCT = "struct<id: string, name: string, email: string, created_at: string>"
ENVELOPE_FORMS = [
    (IMAGE_STRUCT, IMAGE_STRUCT),
    (IMAGE_STRUCT, "string"),
    ("string", IMAGE_STRUCT),
    ("string", "string"),
]
IMAGE_COLUMNS = ["id", "name", "email", "created_at"]
CHANGELOG_COLUMNS = ["partition", "offset", "step", "kind", "op", *IMAGE_COLUMNS]
KNOWN_OPS = ["c", "r", "u", "d"]


def _struct_image(image: Column, side: str) -> Column:
    return F.when(
        image.isNotNull(),
        F.struct(
            long_field(image["id"], F.col("_text"), side, "id").alias("id"),
            string_field(image["name"], F.col("_text"), side, "name").alias("name"),
            string_field(image["email"], F.col("_text"), side, "email").alias("email"),
            string_field(image["created_at"], F.col("_text"), side, "created_at").alias("created_at"),
        ),
    )


def _with_envelope(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("_text", message_text(F.col("value")))
    ok_flags: list[Column] = []
    op = before = after = None
    for n, (before_type, after_type) in enumerate(ENVELOPE_FORMS):
        fields = [("before", before_type), ("after", after_type), ("op", "string")]
        form = parse_object(F.col("_text"), fields)
        if ok_flags:
            # A later form is parsed only for records every earlier form rejected.
            tried = ok_flags[0]
            for flag in ok_flags[1:]:
                tried = tried | flag
            form = F.when(~tried, form)
        parsed = parsed.withColumn(f"_form{n}", form).withColumn(
            f"_ok{n}", parsed_ok(F.col("_text"), F.col(f"_form{n}"))
        )
        ok = F.col(f"_ok{n}")
        ok_flags.append(ok)
        form_col = F.col(f"_form{n}")
        this_before = form_col["before"] if before_type == IMAGE_STRUCT else F.lit(None)
        this_after = form_col["after"] if after_type == IMAGE_STRUCT else F.lit(None)
        op = F.when(ok, form_col["op"]) if op is None else op.when(ok, form_col["op"])
        before = F.when(ok, this_before) if before is None else before.when(ok, this_before)
        after = F.when(ok, this_after) if after is None else after.when(ok, this_after)
    any_ok = ok_flags[0]
    for flag in ok_flags[1:]:
        any_ok = any_ok | flag
    return (
        parsed.withColumn("_ok", any_ok)
        .withColumn("_op", op)
        .withColumns({"_read_before": before, "_read_after": after})
        .withColumn("_before", _struct_image(F.col("_read_before"), "before"))
        .withColumn("_after", _struct_image(F.col("_read_after"), "after"))
    )


def _images_present(op: Column, before: Column, after: Column) -> Column:
    return (
        (op.isin("c", "r") & after.isNotNull())
        | ((op == "u") & before.isNotNull() & after.isNotNull())
        | ((op == "d") & before.isNotNull())
    )


def change_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand envelopes into change rows with ``_foreign`` order information.

    ``_foreign`` is true for the old id's ``-U`` of an id-changing update, which
    stands in the new id's partition.  ``keep`` names extra record columns to
    carry (for example ``timestamp``).
    """
    env = _with_envelope(records)
    op, before, after = F.col("_op"), F.col("_before"), F.col("_after")

    def change(step: int, kind: str, image: Column, foreign: Column = F.lit(False)) -> Column:
        return F.struct(
            F.col("partition"),
            F.col("offset"),
            *[F.col(k) for k in keep],
            F.lit(step).alias("step"),
            F.lit(kind).alias("kind"),
            op.alias("op"),
            *[image[c].alias(c) for c in IMAGE_COLUMNS],
            foreign.alias("_foreign"),
        )

    moved = ~before["id"].eqNullSafe(after["id"])
    rows = (
        F.when(op.isin("c", "r"), F.array(change(1, "+I", after)))
        .when(op == "u", F.array(change(0, "-U", before, moved), change(1, "+U", after)))
        .when(op == "d", F.array(change(0, "-D", before)))
    )
    return select_many(env, F.when(_images_present(op, before, after), rows))


def changelog(records: DataFrame) -> DataFrame:
    """Change rows ``partition, offset, step, kind, op, id, name, email, created_at``."""
    return change_rows(records).select(*CHANGELOG_COLUMNS)


def cdc_rejects(records: DataFrame) -> DataFrame:
    """Records that give no change rows, as ``topic, partition, offset, reason``.

    Reasons, first match wins: ``tombstone``, ``unparsable`` (empty, bad
    UTF-8, not one complete JSON value, or not an object), ``unknown_op``
    (absent, not a string, or not c/r/u/d) and ``missing_image``.
    """
    env = _with_envelope(records)
    op = F.col("_op")
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("_ok"), F.lit("unparsable"))
        .when(op.isNull() | ~op.isin(*KNOWN_OPS), F.lit("unknown_op"))
        .when(~_images_present(op, F.col("_before"), F.col("_after")), F.lit("missing_image"))
    )
    env = env.withColumn("_reason", reason)
    return select_where(
        env,
        F.col("_reason").isNotNull(),
        [F.col("topic"), F.col("partition"), F.col("offset"), F.col("_reason").alias("reason")],
    )


def key_changes(records: DataFrame) -> DataFrame:
    """Updates that move a row to another id: ``partition, offset, old_id, new_id``.

    Such an update removes the old id from every replica; listing them makes
    that visible.  Updates with a null id on either side are not listed.
    """
    env = _with_envelope(records)
    op, before, after = F.col("_op"), F.col("_before"), F.col("_after")
    moved = (
        (op == "u")
        & _images_present(op, before, after)
        & before["id"].isNotNull()
        & after["id"].isNotNull()
        & (before["id"] != after["id"])
    )
    return select_where(
        env,
        moved,
        [F.col("partition"), F.col("offset"), before["id"].alias("old_id"), after["id"].alias("new_id")],
    )


def fold_changes(changes: DataFrame) -> DataFrame:
    """Last applied change per id: ``id, deleted, name, email, created_at, last_partition, last_offset``.

    Within a topic partition changes apply in offset order.  Of an id's
    partitions those that only remove it, because an update there moved its row
    to another id, apply last.  Rows with a null id are dropped.  ``deleted``
    is true when the id's last change removes it (``-D``, or ``-U`` of an
    id-changing update), and then the image columns are null.
    """
    change = F.struct("kind", "name", "email", "created_at", "partition", "offset")
    by_partition = (
        changes.where(F.col("id").isNotNull())
        .groupBy("id", "partition")
        .agg(F.max_by(change, F.struct("offset", "step")).alias("_last"), F.every("_foreign").alias("_only_moved"))
    )
    order = F.struct("_only_moved", "_last.offset", "partition")
    folded = by_partition.groupBy("id").agg(F.max_by("_last", order).alias("_last"))
    deleted = F.col("_last.kind").isin("-D", "-U")
    return folded.select(
        "id",
        deleted.alias("deleted"),
        *[F.when(~deleted, F.col(f"_last.{c}")).alias(c) for c in ("name", "email", "created_at")],
        F.col("_last.partition").alias("last_partition"),
        F.col("_last.offset").alias("last_offset"),
    )


def live_rows(folded: DataFrame) -> DataFrame:
    """Rows present after the fold: ``id, name, email, created_at``."""
    return folded.where(~F.col("deleted")).select(*IMAGE_COLUMNS)


__all__ = [
    "CHANGELOG_COLUMNS",
    "IMAGE_COLUMNS",
    "cdc_rejects",
    "change_rows",
    "changelog",
    "fold_changes",
    "key_changes",
    "live_rows",
]
