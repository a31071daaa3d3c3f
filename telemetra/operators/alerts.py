"""The alert store as tables: delivery, requests against alerts, registry replay, counts.

Stores are never changed in place: every operation returns a new snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import ntz_literal


#: Subscribers to all vehicles that travel together in one row, about.
SUBSCRIBER_BLOCK = 10_000


def deliver_alerts(alerts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each alert once per subscriber of its vehicle and once per subscriber of all vehicles.

    The alert's columns are kept; ``subscriber_id`` and ``channel`` are added.
    The per-vehicle side is an equi-join.  Every alert
    goes to every all-vehicle subscriber: those are gathered in blocks of about
    ``SUBSCRIBER_BLOCK``, and each alert meets each block by its number.
    """
    subs = subscriptions.select("subscriber_id", "vehicle_id").distinct()
    per_vehicle = alerts.join(subs.filter(F.col("vehicle_id").isNotNull()), "vehicle_id").select(
        *alerts.columns, "subscriber_id", F.lit("vehicle").alias("channel")
    )
    everyone = subs.filter(F.col("vehicle_id").isNull()).select("subscriber_id").distinct()
    blocks = max(1, -(-everyone.count() // SUBSCRIBER_BLOCK))
    listed = everyone.groupBy(F.pmod(F.xxhash64("subscriber_id"), F.lit(blocks)).alias("_block")).agg(
        F.collect_list("subscriber_id").alias("_ids")
    )
    numbered = alerts.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("_block"))
    to_all = numbered.join(listed, "_block").select(
        *alerts.columns, F.explode("_ids").alias("subscriber_id"), F.lit("all").alias("channel")
    )
    return per_vehicle.unionByName(to_all)


def route_alerts(alerts: DataFrame, subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries of each alert to its vehicle's subscribers and to all-vehicle subscribers.

    Returns ``(deliveries, per_alert)`` where per_alert counts messages and
    distinct subscribers.
    """
    deliveries = deliver_alerts(alerts.select("alert_id", "vehicle_id"), subscriptions).drop("vehicle_id")
    return deliveries, delivery_counts(alerts, subscriptions)


def delivery_counts(alerts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages and distinct subscribers of each alert that has any.

    Every alert reaches all subscribers of all vehicles, so these are counted
    once; only deliveries to a vehicle's own subscribers are gone through.
    """
    subs = subscriptions.select("subscriber_id", "vehicle_id").distinct()
    everyone = subs.filter("vehicle_id is null and subscriber_id is not null").select("subscriber_id")
    own = alerts.select("alert_id", "vehicle_id").join(subs, "vehicle_id").join(
        everyone.withColumn("_everywhere", F.lit(True)), "subscriber_id", "left"
    )
    own = own.groupBy(F.col("alert_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_own"), F.countDistinct(F.when(F.col("_everywhere").isNull(), F.col("subscriber_id"))).alias("_only")
    )
    sent = alerts.groupBy("alert_id").agg(F.count(F.lit(1)).alias("_rows")).join(own, F.col("alert_id").eqNullSafe(F.col("_id")), "left")
    return sent.crossJoin(F.broadcast(everyone.agg(F.count(F.lit(1)).alias("_all")))).select(
        "alert_id",
        (F.col("_rows") * F.col("_all") + F.coalesce("_own", F.lit(0))).alias("messages_sent"),
        (F.col("_all") + F.coalesce("_only", F.lit(0))).alias("subscribers_reached"),
    ).filter("messages_sent > 0")


def acknowledge_alerts(alerts: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply 'acknowledge' requests; returns ``(snapshot, outcome)``.

    An alert with requests becomes acknowledged at its latest request time.
    ``outcome`` lists each requested id as 'acknowledged' or 'unknown'.
    """
    reqs = actions.filter(F.col("action") == "acknowledge").groupBy("alert_id").agg(
        F.max("requested_at").alias("_ack_at")
    )
    snap = alerts.join(reqs, "alert_id", "left").select(
        *[
            F.when(F.col("_ack_at").isNotNull(), F.lit(True)).otherwise(F.col("acknowledged")).alias("acknowledged")
            if c == "acknowledged"
            else F.coalesce(F.col("_ack_at"), F.col("acknowledged_at")).alias("acknowledged_at")
            if c == "acknowledged_at"
            else F.col(c)
            for c in config.ALERT_COLUMNS
        ]
    )
    known = alerts.select("alert_id").distinct().withColumn("_known", F.lit(True))
    outcome = reqs.join(known, "alert_id", "left").select(
        "alert_id", F.when(F.col("_known"), "acknowledged").otherwise("unknown").alias("outcome")
    )
    return snap, outcome


def delete_alerts(alerts: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove alerts with a delete request; returns ``(remaining, removed_ids)``."""
    reqs = actions.filter(F.col("action") == "delete").select("alert_id").distinct()
    remaining = alerts.join(reqs, "alert_id", "left_anti")
    removed = alerts.select("alert_id").join(reqs, "alert_id", "left_semi").distinct()
    return remaining, removed


ATTRIBUTES = ["asset_type", "make", "model", "model_year", "depot"]


def registry_snapshot(changes: DataFrame) -> DataFrame:
    """Replay register/update/delete changes (in change_id order) into the active registry.

    Only changes after a vehicle's last register-or-delete matter: if that is a
    delete the vehicle is gone; if a register, its attributes are the
    register's, overwritten by each later non-null update value.  Everything is
    a group-by per vehicle with ``max_by``, no sequential replay.
    """
    resets = changes.filter(F.col("action").isin("register", "delete")).groupBy("vehicle_id").agg(
        F.max_by(F.struct("change_id", "action", "changed_at", *ATTRIBUTES), "change_id").alias("_last")
    )
    live = resets.filter(F.col("_last.action") == "register")
    updates = changes.filter(F.col("action") == "update").join(
        live.select("vehicle_id", F.col("_last.change_id").alias("_reg_id")), "vehicle_id"
    ).filter(F.col("change_id") > F.col("_reg_id"))
    upd = updates.groupBy("vehicle_id").agg(
        F.max_by("changed_at", "change_id").alias("_upd_at"),
        F.max("change_id").alias("_upd_id"),
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("change_id"))).alias(f"_u_{a}") for a in ATTRIBUTES],
    )
    joined = live.join(upd, "vehicle_id", "left")
    return joined.select(
        "vehicle_id",
        *[F.coalesce(F.col(f"_u_{a}"), F.col("_last")[a]).alias(a) for a in ATTRIBUTES],
        F.col("_last.changed_at").alias("registered_at"),
        F.when(F.col("_upd_id").isNotNull(), F.col("_upd_at")).otherwise(F.col("_last.changed_at")).alias(
            "updated_at"
        ),
    )


def alert_stats(alerts: DataFrame) -> DataFrame:
    """Counts in total, unread, and by severity, type and vehicle, in one aggregation."""
    base = alerts.select(
        F.col("severity"), F.col("alert_type"), F.col("vehicle_id"), F.col("acknowledged")
    )
    rolled = base.groupingSets(
        [[], ["severity"], ["alert_type"], ["vehicle_id"]], "severity", "alert_type", "vehicle_id"
    ).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_if(~F.col("acknowledged")).alias("_unread"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: severity=4, alert_type=2, vehicle_id=1 (set when aggregated away)
    dim = (
        F.when(F.col("_gid") == 7, F.lit("total"))
        .when(F.col("_gid") == 3, F.lit("severity"))
        .when(F.col("_gid") == 5, F.lit("type"))
        .when(F.col("_gid") == 6, F.lit("vehicle"))
    )
    val = (
        F.when(F.col("_gid") == 7, F.lit("all"))
        .when(F.col("_gid") == 3, F.col("severity"))
        .when(F.col("_gid") == 5, F.col("alert_type"))
        .when(F.col("_gid") == 6, F.col("vehicle_id"))
    )
    main = rolled.select(dim.alias("dimension"), val.alias("value"), "alert_count", "_unread", "_gid")
    unread = main.filter(F.col("_gid") == 7).select(
        F.lit("unread").alias("dimension"), F.lit("all").alias("value"), F.col("_unread").alias("alert_count")
    )
    return main.select("dimension", "value", "alert_count").unionByName(unread)


def list_alerts(
    alerts: DataFrame,
    vehicle_id: str | None = None,
    severity: str | None = None,
    alert_type: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Newest matching alerts (ties by alert_id) with totals counted over the returned rows."""
    f = alerts
    for c, v in (("vehicle_id", vehicle_id), ("severity", severity), ("alert_type", alert_type)):
        if v is not None:
            f = f.filter(F.col(c) == v)
    top = f.orderBy(F.col("created_at").desc(), F.col("alert_id")).limit(limit)
    w = Window.orderBy(F.col("created_at").desc(), F.col("alert_id"))
    everything = Window.partitionBy(F.lit(1))
    return top.select(
        "alert_id",
        F.row_number().over(w).cast("int").alias("position"),
        "created_at",
        "message",
        F.count(F.lit(1)).over(everything).alias("total_count"),
        F.count_if(~F.col("acknowledged")).over(everything).alias("unread_count"),
    )


def append_alerts(store: DataFrame, generated: DataFrame, as_of: datetime) -> DataFrame:
    """Append generated alerts with ids ``sha256(vehicle|type|time)``, defaults and ``as_of`` time."""
    created = ntz_literal(as_of)
    new = generated.select(
        F.sha2(
            F.concat_ws("|", "vehicle_id", "alert_type", F.date_format(created, "yyyy-MM-dd HH:mm:ss")), 256
        ).alias("alert_id"),
        "vehicle_id",
        "alert_type",
        F.coalesce(F.col("severity"), F.lit("medium")).alias("severity"),
        "message",
        F.lit("").alias("details"),
        F.lit(False).alias("acknowledged"),
        created.alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("acknowledged_at"),
    )
    return store.select(*config.ALERT_COLUMNS).unionByName(new)
