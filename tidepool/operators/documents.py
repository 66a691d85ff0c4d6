"""Document collections as tables: scans, appends, puts, updates, upserts, deletes, versions.

A collection is a table with an ``_id`` column. Mutations never rewrite rows in place: each one
computes the next snapshot with joins and aggregates, and the caller writes it to a new folder and
publishes it after the write succeeded (see ``tidepool.streaming.sinks.publish_snapshot``).

Patches follow the change-feed rules of a search index: a null field means "unchanged", several
patches to one id combine field by field in ``seq`` order, and the last non-null value of each
field wins. Per-id merging is an aggregate (``max_by`` over non-null values), which Spark
pre-aggregates before the shuffle, so an id with very many patches costs no single-task hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import bucket_number


def create_collection(spark, root: str, schema: str) -> DataFrame:
    """Create an empty collection with a declared schema as the first published snapshot, and
    return it read back (so the stored schema can be checked)."""
    from tidepool.streaming.sinks import current_snapshot, publish_snapshot

    publish_snapshot(spark.createDataFrame([], schema), root)
    return current_snapshot(spark, root)


def document_id(*parts: Column) -> Column:
    """A UUID-formatted id derived from the given columns, the same on every retry of a task."""
    h = F.sha2(F.concat_ws("\u0000", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def append(target: DataFrame | None, rows: DataFrame, origin: Column, origin_id: Column,
           target_id: str = "_id") -> DataFrame:
    """Append rows of any shape: fields are matched by name, missing ones are null, and each new
    document gets a generated id derived from its origin (unique when the origin pair is)."""
    new = rows.withColumn(target_id, document_id(origin, origin_id))
    if target is None:
        return new
    return target.unionByName(new, allowMissingColumns=True)


def latest_non_null(field: str, order: str) -> Column:
    """The value of ``field`` on the row with the greatest ``order`` among rows where it is set."""
    present = F.col(field).isNotNull()
    return F.max_by(F.when(present, F.col(field)), F.when(present, F.col(order))).alias(field)


def merge_patches(patches: DataFrame, id_col: str, fields: list[str], order: str = "seq") -> DataFrame:
    """One row per id: each field from its latest non-null patch (null if no patch sets it)."""
    return patches.groupBy(id_col).agg(*[latest_non_null(f, order) for f in fields])


def upsert(target: DataFrame, patches: DataFrame, id_col: str, fields: list[str], order: str = "seq",
           target_id: str = "_id") -> DataFrame:
    """Merge patches into the collection; ids not present become new documents.

    Patched fields overwrite, unpatched fields keep the stored value; fields the collection lacks
    are added (null elsewhere). Replaying the same patches gives the same collection.
    """
    merged = merge_patches(patches, id_col, fields, order).withColumnRenamed(id_col, target_id)
    for f in fields:
        if f not in target.columns:
            target = target.withColumn(f, F.lit(None).cast(merged.schema[f].dataType))
    p = merged.select(target_id, *[F.col(f).alias(f"_p_{f}") for f in fields])
    joined = target.join(p, target_id, "full_outer")
    cols = [F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
            for c in target.columns]
    return joined.select(*cols)


def update_existing(target: DataFrame, patches: DataFrame, id_col: str, fields: list[str],
                    order: str = "seq", target_id: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Merge patches into existing documents only. Returns ``(collection, rejects)``; rejects are
    the patches whose id is not in the collection (updating a missing document is an error)."""
    ids = target.select(F.col(target_id).alias(id_col))
    known = patches.join(ids, id_col, "left_semi")
    rejects = patches.join(ids, id_col, "left_anti")
    merged = merge_patches(known, id_col, fields, order).withColumnRenamed(id_col, target_id)
    for f in fields:
        if f not in target.columns:
            target = target.withColumn(f, F.lit(None).cast(merged.schema[f].dataType))
    p = merged.select(target_id, *[F.col(f).alias(f"_p_{f}") for f in fields])
    joined = target.join(p, target_id, "left")
    cols = [F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
            for c in target.columns]
    return joined.select(*cols), rejects


def replace_documents(target: DataFrame, latest: DataFrame, fields: list[str], target_id: str = "_id"
                      ) -> DataFrame:
    """Replace whole documents by ``latest`` rows (``target_id`` plus ``fields``): one full outer
    join; a replaced document keeps only the new fields, others become null; new ids are added."""
    marked = latest.select(target_id, F.lit(True).alias("_replaced"),
                           *[F.col(f).alias(f"_p_{f}") for f in fields])
    joined = target.join(marked, target_id, "full_outer")
    hit = F.coalesce(F.col("_replaced"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == target_id:
            cols.append(F.col(c))
        elif c in fields:
            cols.append(F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(hit, F.lit(None)).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)


def put(target: DataFrame, docs: DataFrame, id_col: str, fields: list[str], order: str = "seq",
        target_id: str = "_id") -> DataFrame:
    """Insert or wholly replace: per id the latest row replaces the whole document (fields it
    does not carry become null)."""
    latest = (docs.groupBy(id_col)
              .agg(F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order)).alias("_doc"))
              .select(F.col(id_col).alias(target_id), "_doc.*"))
    return replace_documents(target, latest, fields, target_id)


def delete(target: DataFrame, ids: DataFrame, id_col: str, target_id: str = "_id") -> DataFrame:
    """Remove the documents whose id is listed; ids not present delete nothing."""
    return target.join(ids.select(F.col(id_col).alias(target_id)), target_id, "left_anti")


def fetch(target: DataFrame, ids: DataFrame, id_col: str, target_id: str = "_id") -> DataFrame:
    """Documents for a table of requested ids; misses give no row, repeats one row."""
    return target.join(ids.select(F.col(id_col).alias(target_id)), target_id, "left_semi")


def _changes_after_reset(target: DataFrame, feed: DataFrame, id_col: str, fields: list[str], op: str,
                         order: str, target_id: str) -> tuple[DataFrame, DataFrame]:
    """Per id, the last ``index`` or ``delete`` (the reset, with its fields) and the update and
    upsert rows after it, each flagged ``_applies``: upserts always apply, an update only while the
    document exists (it existed at the reset, or an earlier upsert after the reset created it)."""
    resets = (feed.filter(F.col(op).isin("index", "delete"))
              .groupBy(id_col)
              .agg(F.max_by(F.struct(F.col(order).alias("_r_seq"), F.col(op).alias("_r_op"),
                                     *[F.col(f).alias(f"_r_{f}") for f in fields]), F.col(order)).alias("_r"))
              .select(id_col, "_r.*"))
    later = (feed.filter(F.col(op).isin("update", "upsert"))
             .join(resets.select(id_col, "_r_seq", "_r_op"), id_col, "left")
             .filter(F.col("_r_seq").isNull() | (F.col(order) > F.col("_r_seq"))))
    stored = target.select(F.col(target_id).alias(id_col), F.lit(True).alias("_stored"))
    # Position of the first upsert after the reset, per id: an aggregate joined back, so an id with
    # very many changes is pre-aggregated per task rather than gathered into one window.
    first_upsert = (later.filter(F.col(op) == "upsert").groupBy(id_col)
                    .agg(F.min(order).alias("_first_upsert")))
    later = later.join(stored, id_col, "left").join(first_upsert, id_col, "left")
    exists_before = F.when(F.col("_r_op") == "index", True).when(F.col("_r_op") == "delete", False) \
        .otherwise(F.coalesce(F.col("_stored"), F.lit(False)))
    applies = ((F.col(op) == "upsert") | exists_before
               | F.coalesce(F.col("_first_upsert") < F.col(order), F.lit(False)))
    return resets, later.withColumn("_applies", applies)


def feed_rejects(target: DataFrame, feed: DataFrame, id_col: str, op: str = "op", order: str = "seq",
                 target_id: str = "_id") -> DataFrame:
    """Update operations that found no document when they ran."""
    _, later = _changes_after_reset(target, feed, id_col, [], op, order, target_id)
    return later.filter((F.col(op) == "update") & ~F.col("_applies")).select(*feed.columns)


def apply_feed(target: DataFrame, feed: DataFrame, id_col: str, fields: list[str], op: str = "op",
               order: str = "seq", target_id: str = "_id") -> DataFrame:
    """Apply index, update, upsert and delete operations together, in ``order``.

    Per id, the last ``index`` or ``delete`` resets the document (to the row's fields, or to
    nothing); later ``upsert`` rows create it when missing, and ``update`` rows apply only while
    it exists. The outcome is computed with aggregates and joins instead of a per-id loop.
    """
    resets, later = _changes_after_reset(target, feed, id_col, fields, op, order, target_id)
    applied = later.filter("_applies")
    patch = applied.groupBy(id_col).agg(*[latest_non_null(f, order) for f in fields],
                                        F.max(F.col(op) == "upsert").alias("_created"))

    for f in fields:
        if f not in target.columns:
            target = target.withColumn(f, F.lit(None).cast(feed.schema[f].dataType))
    base = (target.withColumnRenamed(target_id, id_col).withColumn("_stored", F.lit(True))
            .join(resets, id_col, "full_outer")
            .join(patch.select(id_col, "_created", *[F.col(f).alias(f"_p_{f}") for f in fields]),
                  id_col, "full_outer"))
    reset_index = F.col("_r_op") == "index"
    exists = (F.when(reset_index, True)
              .when(F.col("_r_op") == "delete", F.coalesce(F.col("_created"), F.lit(False)))
              .otherwise(F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(F.col("_created"), F.lit(False))))
    cols = []
    for c in target.columns:
        if c == target_id:
            cols.append(F.col(id_col).alias(target_id))
        elif c in fields:
            base_val = (F.when(reset_index, F.col(f"_r_{c}"))
                        .when(F.col("_r_op") == "delete", F.lit(None))
                        .otherwise(F.col(c)))
            cols.append(F.coalesce(F.col(f"_p_{c}"), base_val).alias(c))
        else:
            # A reset (index or delete) clears every field the feed does not carry.
            cols.append(F.when(F.col("_r_op").isNotNull(), F.lit(None)).otherwise(F.col(c)).alias(c))
    return base.filter(exists).select(*cols)


def feed_events(target: DataFrame, feed: DataFrame, id_col: str, fields: list[str], time: str, op: str = "op",
                order: str = "seq", target_id: str = "_id", chunk_size: int = 1 << 20) -> DataFrame:
    """Every change in order with ``_exists``, whether its document existed before it, and the stored documents that
    the feed changes as the first event of their id (``op`` and ``order`` null).

    Rows are ordered by ``_order`` within an id and ``_chunk``, so an id with very many changes spreads over tasks.
    """
    kept = [c for c in target.columns if c != target_id]
    changes = feed.select(F.col(id_col).alias(target_id), op, order, time, *fields,
                          *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in kept if c not in fields])
    stored = target.join(feed.select(F.col(id_col).alias(target_id)), target_id, "left_semi")
    events = changes.unionByName(stored, allowMissingColumns=True)
    # Before all changes, whose numbers are far from this one.
    events = events.withColumn("_order", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 62))))
    events = events.withColumn("_chunk", bucket_number(F.col("_order"), chunk_size))
    leaves = F.when(F.col(op).isNull() | F.col(op).isin("index", "upsert"), True).when(F.col(op) == "delete", False)
    before = Window.partitionBy(target_id, "_chunk").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(target_id).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (events.select(target_id, "_chunk", "_order", leaves.alias("_leaves")).groupBy(target_id, "_chunk")
              .agg(latest_non_null("_leaves", "_order"))
              .select(target_id, "_chunk", F.last("_leaves", ignorenulls=True).over(earlier).alias("_earlier")))
    exists = F.coalesce(F.last(leaves, ignorenulls=True).over(before), F.col("_earlier"), F.lit(False))
    return events.join(chunks, [target_id, "_chunk"]).withColumn("_exists", exists).drop("_earlier")


def states(events: DataFrame, time: str, op: str = "op", order: str = "seq",
           target_id: str = "_id") -> DataFrame:
    """The states of each document that ``feed_events`` tells of: ``version`` from 1, ``from_seq``, ``valid_from``,
    ``valid_to`` and all fields as they were.

    A stored document, an index or upsert, and an update of an existing document start a state; a delete only ends
    one. An index sets all fields, also to null, and so does a delete; updates and upserts set those they carry.
    """
    helpers = {target_id, op, order, time, "_order", "_chunk", "_exists"}
    values = [c for c in events.columns if c not in helpers]
    events = events.where(F.col(op).isNull() | F.col(op).isin("index", "upsert") | F.col("_exists"))
    sets_all = F.col(op).isNull() | F.col(op).isin("index", "delete")
    deleted = F.coalesce(F.col(op) == "delete", F.lit(False))  # whatever fields the change carries
    # A struct tells a field set to null from one left alone.
    events = events.select(target_id, "_chunk", "_order", order, time, (~deleted).cast("long").alias("_starts"),
                           *[F.when(sets_all | F.col(c).isNotNull(), F.struct(F.when(~deleted, F.col(c)).alias("value"))).alias(c) for c in values])
    by_chunk = Window.partitionBy(target_id).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (events.groupBy(target_id, "_chunk")
              .agg(F.sum("_starts").alias("_n"), F.min_by(time, "_order").alias("_first"), *[latest_non_null(c, "_order") for c in values])
              .select(target_id, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"), F.lead("_first").over(by_chunk).alias("_next"),
                      *[F.last(c, ignorenulls=True).over(earlier).alias(f"_e_{c}") for c in values]))
    within = Window.partitionBy(target_id, "_chunk").orderBy("_order")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    told = events.join(chunks, [target_id, "_chunk"]).select(
        target_id, (F.col("_n") + F.sum("_starts").over(so_far)).alias("version"), F.col(order).alias("from_seq"),
        F.col(time).alias("valid_from"), F.coalesce(F.lead(time).over(within), F.col("_next")).alias("valid_to"), "_starts",
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_e_{c}"))["value"].alias(c) for c in values])
    return told.where("_starts = 1").drop("_starts")


def version_decisions(target: DataFrame, writes: DataFrame, id_col: str, version: str = "version",
                      order: str = "seq", target_id: str = "_id", target_version: str = "_version",
                      chunk_size: int = 1 << 20) -> DataFrame:
    """Decide every versioned write, in ``order``, against the state left by the writes before it.

    Adds ``_current`` (the version before the write), ``_accepted`` and ``_new_v``. The stored
    version counts as 1 when null and 0 for an unknown id. A write with version v is accepted only
    when v exceeds the current version and then sets it to v; a write without one is accepted and
    adds 1. The current version before write i is
    ``A + max(stored, max over earlier versioned writes j of (v_j - A_j))``, where ``A`` counts the
    unversioned writes so far, so decisions follow from running sums and maxima.
    """
    stored = target.select(F.col(target_id).alias(id_col),
                           F.coalesce(F.col(target_version), F.lit(1)).alias("_stored_v"))
    w = writes.join(stored, id_col, "left").withColumn("_stored_v", F.coalesce("_stored_v", F.lit(0)))
    # Per id, in order chunks (an id with very many writes spreads over tasks): within a chunk,
    # a = unversioned writes so far and m = max over earlier rows of (v - a); a small per-chunk
    # table carries both across chunks, joined back once.
    w = w.withColumn("_chunk", bucket_number(F.col(order).cast("long"), chunk_size))
    within = Window.partitionBy(id_col, "_chunk").orderBy(order)
    unversioned = F.col(version).isNull().cast("long")
    w = w.withColumn("_la", F.sum(unversioned).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    w = w.withColumn("_lm", F.max(F.col(version) - F.col("_la")).over(
        within.rowsBetween(Window.unboundedPreceding, -1)))
    by_chunk = Window.partitionBy(id_col).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (w.groupBy(id_col, "_chunk")
              .agg(F.sum(unversioned).alias("_ca"), F.max(F.col(version) - F.col("_la")).alias("_cm"))
              .withColumn("_off", F.coalesce(F.sum("_ca").over(earlier), F.lit(0)))
              .withColumn("_prior_m", F.max(F.col("_cm") - F.col("_off")).over(earlier))
              .select(id_col, "_chunk", "_off", "_prior_m"))
    w = w.join(chunks, [id_col, "_chunk"], "inner")
    a = F.col("_off") + F.col("_la")
    m = F.greatest(F.col("_prior_m"), F.col("_lm") - F.col("_off"))
    current = a - unversioned + F.greatest(F.col("_stored_v"), F.coalesce(m, F.col("_stored_v")))
    w = w.withColumn("_current", current)
    w = w.withColumn("_accepted", F.col(version).isNull() | (F.col(version) > F.col("_current")))
    w = w.withColumn("_new_v", F.when(F.col(version).isNull(), F.col("_current") + 1).otherwise(F.col(version)))
    return w.drop("_chunk", "_la", "_lm", "_off", "_prior_m", "_stored_v")


def apply_version_decisions(target: DataFrame, decisions: DataFrame, id_col: str, fields: list[str],
                            order: str = "seq", target_id: str = "_id", target_version: str = "_version"
                            ) -> DataFrame:
    """The collection after the accepted writes: the last accepted write per id replaces it."""
    last = (decisions.filter("_accepted").groupBy(id_col)
            .agg(F.max_by(F.struct(F.col("_new_v").alias(target_version), *[F.col(f) for f in fields]),
                          F.col(order)).alias("_doc"))
            .select(F.col(id_col).alias(target_id), "_doc.*"))
    return replace_documents(target, last, [target_version, *fields], target_id)


def version_conflicts(decisions: DataFrame, id_col: str, version: str = "version", order: str = "seq"
                      ) -> DataFrame:
    """Rejected writes with the version they met and the one they offered."""
    return decisions.filter(~F.col("_accepted")).select(
        id_col, order, F.col("_current").alias("stored_version"), F.col(version).alias("offered_version"))


def versioned_write(target: DataFrame, writes: DataFrame, id_col: str, fields: list[str],
                    version: str = "version", order: str = "seq", target_id: str = "_id",
                    target_version: str = "_version", chunk_size: int = 1 << 20
                    ) -> tuple[DataFrame, DataFrame]:
    """Write whole documents with optional versions. Returns ``(collection, conflicts)``.

    Both come from the same decisions; checkpoint them first when writing both outputs.
    """
    decisions = version_decisions(target, writes, id_col, version, order, target_id, target_version, chunk_size)
    return (apply_version_decisions(target, decisions, id_col, fields, order, target_id, target_version),
            version_conflicts(decisions, id_col, version, order))
