"""Type 2 customer history: change detection, snapshot merges and full replays.

Tracked attributes are ``city`` and ``segment``; they are compared exactly and
NULL-safely (a trailing space or a NULL change counts).  Name and email are
copied onto the version a change closes and onto the version it opens.

Applying snapshots in date order one at a time has a set-based equivalent:
for each customer, line up its current version followed by its snapshot rows
in date order.  A row opens a version exactly when its tracked attributes
differ from the row before it, because a row that opens nothing equals the
current version.  A version ends where the next opened one starts and takes
that row's name and email.  So any number of snapshots is applied with one
window pass partitioned by ``customer_id``; each partition group holds one
customer's rows and is bounded by the number of snapshots, however skewed the
order data is.  New versions get keys in (snapshot date, hashed id) order after
the current maximum, exactly as applying the snapshots one by one would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import OPEN_END
from larder.operators.keys import assign_surrogate_keys, max_key

TRACKED = ("city", "segment")
SOURCE_COLUMNS = ("customer_id", "full_name", "email", "city", "segment", "signup_date")


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per (customer, snapshot date); re-sent copies count once.

    Rows equal in those two columns are copies, so any deterministic pick is
    the row; the smallest one is kept.
    """
    cols = [c for c in SOURCE_COLUMNS if c != "customer_id"]
    picked = (snapshots.groupBy("customer_id", "snapshot_date")
              .agg(F.min(F.struct(*cols)).alias("__row")))
    return picked.select("snapshot_date", "customer_id", *[F.col("__row")[c].alias(c) for c in cols])


def _differs(left_prefix: str = "", right_prefix: str = "d_") -> F.Column:
    out = F.lit(False)
    for c in TRACKED:
        out = out | ~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return out


def change_set(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Source customers whose tracked attributes differ from their current version."""
    current = dim.filter("is_current").select(
        "customer_id", *[F.col(c).alias(f"d_{c}") for c in TRACKED])
    return (source.join(current, "customer_id")
            .filter(_differs())
            .select("customer_id", "full_name", "email", "city", "segment"))


def apply_snapshots(dim: DataFrame, snapshots: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Next ``dim_customer`` after applying ``snapshots`` in snapshot-date order (see below)."""
    out_cols = ["customer_key", "customer_id", "full_name", "email", "city", "segment",
                "valid_from", "valid_to", "is_current"]
    return history_with_lineage(dim, snapshots, first_orders).select(*out_cols)


# Extra columns of ``history_with_lineage``: the snapshot date that opened a
# version (NULL for versions that existed before) and the name and email it
# opened with.
LINEAGE_COLUMNS = ("opened_on", "opened_name", "opened_email")


def history_with_lineage(dim: DataFrame, snapshots: DataFrame,
                         first_orders: DataFrame) -> DataFrame:
    """Next ``dim_customer`` after applying ``snapshots`` in snapshot-date order.

    ``snapshots`` has the snapshot columns (one or many dates; copies are
    folded).  ``first_orders`` gives each customer's first UTC order date and
    backdates the first version of a customer the dimension has never seen.
    Customers absent from the snapshots and non-current versions are untouched.
    """
    snaps = distinct_snapshot_rows(snapshots)
    current = dim.filter("is_current")
    state = current.select(
        "customer_id", "customer_key", "full_name", "email", "city", "segment", "valid_from",
        F.lit(None).cast("date").alias("snapshot_date"), F.lit(None).cast("date").alias("signup_date"),
        F.lit(0).alias("phase"))
    events = snaps.select(
        "customer_id", F.lit(None).cast("bigint").alias("customer_key"), "full_name", "email",
        "city", "segment", F.lit(None).cast("date").alias("valid_from"), "snapshot_date",
        "signup_date", F.lit(1).alias("phase"))
    w = Window.partitionBy("customer_id").orderBy("phase", "snapshot_date")
    lined = (state.unionByName(events)
             .withColumn("__prev_city", F.lag("city").over(w))
             .withColumn("__prev_segment", F.lag("segment").over(w))
             .withColumn("__first", F.lag("phase").over(w).isNull()))
    opens = (F.col("phase") == 0) | F.col("__first") | ~(
        F.col("city").eqNullSafe(F.col("__prev_city"))
        & F.col("segment").eqNullSafe(F.col("__prev_segment")))
    versions = lined.filter(opens)
    nxt = Window.partitionBy("customer_id").orderBy("phase", "snapshot_date")
    versions = (versions
                .withColumn("__has_next", F.lead("phase").over(nxt).isNotNull())
                .withColumn("__next_date", F.lead("snapshot_date").over(nxt))
                .withColumn("__next_name", F.lead("full_name").over(nxt))
                .withColumn("__next_email", F.lead("email").over(nxt)))
    has_next = F.col("__has_next")
    closed_name = F.when(has_next, F.col("__next_name")).otherwise(F.col("full_name"))
    closed_email = F.when(has_next, F.col("__next_email")).otherwise(F.col("email"))
    valid_to = F.when(has_next, F.col("__next_date")).otherwise(F.lit(OPEN_END))
    out_cols = ["customer_key", "customer_id", "full_name", "email", "city", "segment",
                "valid_from", "valid_to", "is_current", *LINEAGE_COLUMNS]

    # Pinned once: both the rewritten current rows and the opened versions read it.
    versions = versions.checkpoint(eager=True)
    # Every current row is a phase-0 row of ``versions`` (it always opens), so
    # rewriting those rows covers changed and unchanged customers alike.
    updated_state = versions.filter("phase = 0").select(
        "customer_key", "customer_id", closed_name.alias("full_name"), closed_email.alias("email"),
        "city", "segment", "valid_from", valid_to.alias("valid_to"), (~has_next).alias("is_current"),
        F.lit(None).cast("date").alias("opened_on"), F.col("full_name").alias("opened_name"),
        F.col("email").alias("opened_email"))

    opened = (versions.filter("phase = 1")
              .join(first_orders, "customer_id", "left")
              .select(
                  "customer_id", closed_name.alias("full_name"), closed_email.alias("email"),
                  "city", "segment",
                  F.when(F.col("__first"), F.least("signup_date", "first_order_date"))
                  .otherwise(F.col("snapshot_date")).alias("valid_from"),
                  valid_to.alias("valid_to"), (~has_next).alias("is_current"),
                  "snapshot_date", F.col("snapshot_date").alias("opened_on"),
                  F.col("full_name").alias("opened_name"), F.col("email").alias("opened_email")))
    keyed = assign_surrogate_keys(
        opened, "customer_key",
        [F.col("snapshot_date"), F.xxhash64(F.col("customer_id")), F.col("customer_id")],
        start_after=max_key(dim, "customer_key"))
    history = dim.filter(~F.col("is_current")).select(
        *out_cols[:9], F.lit(None).cast("date").alias("opened_on"),
        F.col("full_name").alias("opened_name"), F.col("email").alias("opened_email"))
    return (history.unionByName(updated_state.select(*out_cols))
            .unionByName(keyed.select(*out_cols)))


def history_as_of(history: DataFrame, night) -> DataFrame:
    """The dimension as it stood after applying the snapshots dated up to ``night``.

    ``history`` comes from ``history_with_lineage``; ``night`` must not be
    earlier than the snapshots its starting dimension already held.  Versions opened later are
    left out; versions closed later are current again, with the name and
    email they opened with.  A projection: no shuffle.
    """
    night_lit = F.lit(night)
    opened = F.col("opened_on").isNull() | (F.col("opened_on") <= night_lit)
    closed = F.col("valid_to") <= night_lit
    return history.filter(opened).select(
        "customer_key", "customer_id",
        F.when(closed, F.col("full_name")).otherwise(F.col("opened_name")).alias("full_name"),
        F.when(closed, F.col("email")).otherwise(F.col("opened_email")).alias("email"),
        "city", "segment", "valid_from",
        F.when(closed, F.col("valid_to")).otherwise(F.lit(OPEN_END)).alias("valid_to"),
        (~closed).alias("is_current"))


def latest_source_values(customers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each customer's latest name and email: its latest snapshot row, else its extract row."""
    base = customers.select("customer_id", "full_name", "email",
                            F.lit(0).alias("phase"), F.lit(None).cast("date").alias("snapshot_date"))
    later = distinct_snapshot_rows(snapshots).select(
        "customer_id", "full_name", "email", F.lit(1).alias("phase"), "snapshot_date")
    latest = (base.unionByName(later).groupBy("customer_id")
              .agg(F.max_by(F.struct("full_name", "email"),
                            F.struct("phase", "snapshot_date")).alias("__v")))
    return latest.select("customer_id", F.col("__v.full_name").alias("full_name"),
                         F.col("__v.email").alias("email"))


def with_type1_names(dim: DataFrame, latest: DataFrame) -> DataFrame:
    """Every version carries its customer's latest name and email (true Type 1)."""
    renamed = latest.select("customer_id", F.col("full_name").alias("__name"),
                            F.col("email").alias("__email"), F.lit(True).alias("__hit"))
    joined = dim.join(renamed, "customer_id", "left")
    return joined.select(
        "customer_key", "customer_id",
        F.when(F.col("__hit"), F.col("__name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(F.col("__hit"), F.col("__email")).otherwise(F.col("email")).alias("email"),
        "city", "segment", "valid_from", "valid_to", "is_current")


def segment_migrations(dim: DataFrame) -> DataFrame:
    """Customers moving between segments, per month of the change.

    Consecutive versions of one customer (by ``valid_from``) whose segment
    differs count one move from the old to the new segment, in the month the
    new version starts.  The window holds one customer's versions, bounded by
    the number of snapshots.
    """
    w = Window.partitionBy("customer_id").orderBy("valid_from", "customer_key")
    moves = (dim.select("customer_id", "customer_key", "segment", "valid_from")
             .withColumn("from_segment", F.lag("segment").over(w))
             .filter(F.col("from_segment").isNotNull()
                     & ~F.col("from_segment").eqNullSafe(F.col("segment"))))
    return (moves.groupBy(F.trunc("valid_from", "month").alias("month"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .orderBy("month", "from_segment", "to_segment"))
