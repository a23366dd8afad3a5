"""Dated deliveries of the customer and account extracts.

Every delivery holds a whole extract, but little changes from one to the next.
So a stored table is a log of changes, in one folder per delivery: the clean
rows that are new or differ, and the ids that vanished.  :func:`current_rows`
reads the latest state of each id.  A delivery counts once its line in the
``applied`` log is written.  One that was stopped before is computed again
from the deliveries before it, into the same folder.

Below ``root``: ``changes/<entity>``, ``quarantine/<entity>`` and
``applied/table_name=<entity>``, each by ``delivered_on``, and ``history``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import normalize_key
from ledgerlake.operators import dedup_by_key, survivor_order
from ledgerlake.plans.silver import CLEANERS, quarantine_rows
from ledgerlake.schemas import KEYS, RAW_COLUMNS
from ledgerlake.sources.sinks import folder_exists, remove_own_folder

SOURCES = {"customers": "bank_customer_deliveries", "accounts": "bank_account_deliveries"}
# Columns whose case carries no meaning.
CASELESS = ("employment_status", "account_status")
PROFILE = (
    "first_name", "last_name", "gender", "date_of_birth", "email", "employment_status",
    "annual_income", "city", "postcode", "customer_since",
)
_COUNTS = ("inserted_rows", "updated_rows", "unchanged_rows", "removed_rows", "quarantined_rows")
_APPLIED = "table_name string, delivered_on date, " + ", ".join(f"{c} bigint" for c in _COUNTS)
_HISTORY = (
    "customer_id string, attribute string, changed_on date, previous_delivered_on date, old_value string, new_value string"
)
_MONEY = "decimal(28,2)"


def read_deliveries(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The deliveries of ``entity`` as they came: ``delivered_on`` and the raw columns."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{SOURCES[entity]}.parquet").select("delivered_on", *RAW_COLUMNS[entity])


def delivery_days(raw: DataFrame) -> list[dt.date]:
    """The dates of the deliveries in order; there is one for each, whatever its size."""
    return sorted(r[0] for r in raw.select("delivered_on").distinct().collect())


def clean_deliveries(raw: DataFrame, entity: str) -> DataFrame:
    """``delivered_on`` and the clean columns: one row per delivery and id, each delivery cleaned on its own."""
    key = KEYS[entity]
    keyed = raw.withColumn("_key", normalize_key(key)).filter("_key IS NOT NULL")
    rows = dedup_by_key(keyed, ["delivered_on", "_key"], survivor_order(RAW_COLUMNS[entity][1:])).drop("_key")
    clean = CLEANERS[entity](rows, None).drop("dwh_create_date")
    return clean.select("delivered_on", *[c for c in clean.columns if c != "delivered_on"])


def _values(columns: list[str] | tuple[str, ...], row: str | None = None) -> Column:
    """What two rows are compared by: NULL equals NULL, and statuses ignore case."""
    field = lambda c: F.col(c if row is None else f"{row}.{c}")
    return F.struct(*[(F.upper(field(c)) if c in CASELESS else field(c)).alias(c) for c in columns])


def current_rows(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The clean table as of the last applied delivery, with the load time of each row's last change."""
    last = applied_deliveries(spark, root).filter(F.col("table_name") == entity).agg(F.max("delivered_on")).first()[0]
    if last is None:
        raise ValueError(f"no delivery of {entity} has been applied under {root}")
    log = spark.read.parquet(f"{root}/changes/{entity}").filter(F.col("delivered_on") <= last)
    latest = dedup_by_key(log, KEYS[entity], [F.col("delivered_on").desc()])
    return latest.filter("NOT is_removed").drop("is_removed", "delivered_on")


def applied_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per applied delivery: how many rows were new, changed, unchanged, removed or quarantined."""
    if not folder_exists(spark, f"{root}/applied"):
        return spark.createDataFrame([], _APPLIED)
    return spark.read.schema(_APPLIED).parquet(f"{root}/applied").select("table_name", "delivered_on", *_COUNTS)


def apply_delivery(new: DataFrame, entity: str, day: dt.date, root: str, first: bool, quarantined: int = 0, loaded_at: str | None = None) -> None:
    """Apply the delivery of ``day``, whose clean rows are ``new``, to the stored table.

    Only changes are written.  ``loaded_at`` is stamped on new and changed rows;
    by default it is the day of the delivery.
    """
    spark, key, place = new.sparkSession, KEYS[entity], f"delivered_on={day}"
    stamp = F.lit(loaded_at or str(day)).cast("timestamp_ntz").alias("dwh_create_date")
    old = new.limit(0) if first else current_rows(spark, root, entity)
    pair = old.select(key, F.struct(*new.columns).alias("old")).join(new.select(key, F.struct("*").alias("new")), key, "full")
    change = (
        F.when(F.col("old").isNull(), "inserted_rows").when(F.col("new").isNull(), "removed_rows")
        .when(_values(new.columns, "old") == _values(new.columns, "new"), "unchanged_rows").otherwise("updated_rows")
    )
    # Counted while the changes are written, so the comparison runs once.
    counts = Observation()
    compared = pair.withColumn("change", change).observe(counts, *[F.count_if(F.col("change") == c).alias(c) for c in _COUNTS[:4]])
    rows = compared.filter("change <> 'unchanged_rows'").select(
        key, *[F.col(f"new.{c}").alias(c) for c in new.columns if c != key], stamp, F.col("new").isNull().alias("is_removed")
    )
    rows.write.mode("overwrite").parquet(f"{root}/changes/{entity}/{place}")
    report = [(*(counts.get[c] for c in _COUNTS[:4]), quarantined)]
    line = spark.createDataFrame(report, ", ".join(f"{c} bigint" for c in _COUNTS)).coalesce(1)
    line.write.mode("overwrite").parquet(f"{root}/applied/table_name={entity}/{place}")


def apply_extract_deliveries(deliveries: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the stored tables up to date, delivery by delivery, and report every applied one.

    ``deliveries`` holds raw deliveries by entity.  Those applied before are
    skipped, so a second run changes nothing; one that is older than the last
    applied delivery is refused.  All new deliveries are cleaned in one pass.
    """
    spark = next(iter(deliveries.values())).sparkSession
    for entity, raw in deliveries.items():
        done = {r.delivered_on for r in applied_deliveries(spark, root).filter(F.col("table_name") == entity).collect()}
        fresh = _fresh_days(raw, done)
        if not fresh:
            continue
        raw, stage = raw.filter(F.col("delivered_on").isin(fresh)), f"{root}/_staging/{uuid.uuid4().hex}"
        clean = clean_deliveries(raw, entity)
        clean.write.partitionBy("delivered_on").parquet(stage)
        rejected = quarantine_rows(raw, entity)
        counts = {r.delivered_on: r["count"] for r in rejected.groupBy("delivered_on").count().collect()}
        writer = rejected.write.partitionBy("delivered_on").option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(f"{root}/quarantine/{entity}")
        stored = spark.read.schema(clean.schema).parquet(stage)
        for day in fresh:
            new = stored.filter(F.col("delivered_on") == F.lit(day)).select(*clean.columns[1:])
            apply_delivery(new, entity, day, root, not done, counts.get(day, 0))
            done.add(day)
        remove_own_folder(spark, stage)
    return applied_deliveries(spark, root)


def _fresh_days(raw: DataFrame, done: set[dt.date]) -> list[dt.date]:
    fresh = [day for day in delivery_days(raw) if day not in done]
    if fresh and done and fresh[0] < max(done):
        raise ValueError(f"the delivery of {fresh[0]} is older than the last applied one of {max(done)}")
    return fresh


def attribute_changes(customers: DataFrame) -> DataFrame:
    """Per customer, attribute and delivery: values that differ from the customer's row in the
    latest earlier delivery that holds them.

    ``customers`` are clean deliveries.  NULL is a value; blank text is another.
    """
    columns = RAW_COLUMNS["customers"][1:]
    earlier = F.lag(F.struct("delivered_on", *columns)).over(Window.partitionBy("customer_id").orderBy("delivered_on"))
    text = lambda c: F.col(c).cast("string")
    changed = lambda c: ~(_values([c], "old")).eqNullSafe(_values([c]))
    found = [
        F.when(changed(c), F.struct(F.lit(c).alias("attribute"), text(f"old.{c}").alias("old_value"), text(c).alias("new_value")))
        for c in columns
    ]
    rows = customers.withColumn("old", earlier).filter("old IS NOT NULL")
    each = rows.select("customer_id", "delivered_on", "old.delivered_on", F.explode(F.array_compact(F.array(*found))).alias("change"))
    return each.toDF("customer_id", "changed_on", "previous_delivered_on", "change").select(
        "customer_id", "change.attribute", "changed_on", "previous_delivered_on", "change.old_value", "change.new_value"
    )


def record_attribute_history(raw: DataFrame, root: str) -> DataFrame:
    """Add the changes of deliveries not yet recorded to the stored history, and return all of it.

    What is recorded stays as it is.  A run that was stopped is repeated into
    the same folders, one per delivery.
    """
    spark, store, log = raw.sparkSession, f"{root}/history/attributes", f"{root}/history/recorded"
    done = {r.delivered_on for r in spark.read.parquet(log).collect()} if folder_exists(spark, log) else set()
    fresh = _fresh_days(raw, done)
    if fresh:
        changes = attribute_changes(clean_deliveries(raw, "customers")).filter(F.col("changed_on").isin(fresh))
        writer = changes.write.partitionBy("changed_on").option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(store)
        spark.createDataFrame([(day,) for day in fresh], "delivered_on date").coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(_HISTORY).parquet(store).select(*[c.split()[0] for c in _HISTORY.split(", ")])


def _neighbours(days: list[dt.date]) -> Column:
    """A map from each delivery to the one after it."""
    pairs = [F.lit(d) for pair in zip(days, days[1:]) for d in pair]
    return F.create_map(*pairs) if pairs else F.expr("map_from_arrays(array(date'1970-01-01'), array(date'1970-01-01'))")


def customer_versions(customers: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per version of a customer's profile, with the period in which it held.

    ``customers`` are clean deliveries and ``days`` all delivery dates.  A
    version is a run of successive deliveries with an equal profile; a
    delivery without the customer ends it.
    """
    following = F.try_element_at(_neighbours(days), F.col("delivered_on"))
    time = Window.partitionBy("customer_id").orderBy("delivered_on")
    rows = customers.select("customer_id", "delivered_on", *PROFILE).withColumns({"next": following, "values": _values(PROFILE)})
    goes_on = (F.lag("next").over(time) == F.col("delivered_on")) & (F.lag("values").over(time) == F.col("values"))
    starts = rows.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("starts").over(time).cast("int"))
    versions = numbered.groupBy("customer_id", "version").agg(
        F.min_by(F.struct(*PROFILE), "delivered_on").alias("profile"),
        F.min("delivered_on").alias("valid_from"), F.max_by("next", "delivered_on").alias("valid_to"),
    )
    return versions.select("customer_id", "version", "profile.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def balance_movement(accounts: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per branch and delivery but the first: how its total balance came from the one before.

    ``accounts`` are clean deliveries.  Every account is compared with its own
    row one delivery earlier; what it adds to the branches on both sides is
    summed before it moves, so a branch of any size is a few partial sums.
    """
    state = F.struct("branch_id", F.coalesce("current_balance", F.lit(0).cast("decimal(18,2)")).alias("balance"))
    none = F.lit(None).cast("struct<branch_id: string, balance: decimal(18,2)>")
    following = F.try_element_at(_neighbours(days), F.col("delivered_on"))
    seen = F.array(
        F.struct(F.col("delivered_on").alias("day"), state.alias("now"), none.alias("before")),
        F.struct(following.alias("day"), none.alias("now"), state.alias("before")),
    )
    pairs = (
        accounts.select("account_id", F.explode(seen).alias("s")).select("account_id", "s.*")
        .filter(F.col("day") > F.lit(days[0] if days else None))
        .groupBy("account_id", "day").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    stayed = F.col("now").isNotNull() & F.col("before").isNotNull()
    moved = stayed & ~F.col("now.branch_id").eqNullSafe(F.col("before.branch_id"))
    now, before = F.col("now.balance"), F.col("before.balance")
    parts = {
        "opening_balance": (None, before),
        "new_balance": (F.when(F.col("before").isNull(), now), None),
        "removed_balance": (None, F.when(F.col("now").isNull(), before)),
        "moved_in_balance": (F.when(moved, before), None),
        "moved_out_balance": (None, F.when(moved, before)),
        "changed_balance": (F.when(stayed, now - before), None),
        "closing_balance": (now, None),
    }
    side = lambda i, row: F.when(F.col(row).isNotNull(), F.struct(
        F.col(f"{row}.branch_id").alias("branch_id"),
        *[(F.lit(None) if part[i] is None else part[i]).cast(_MONEY).alias(name) for name, part in parts.items()],
    ))
    each = pairs.select(F.col("day").alias("delivered_on"), F.explode(F.array_compact(F.array(side(0, "now"), side(1, "before")))).alias("p"))
    total = lambda c: F.coalesce(F.sum(f"p.{c}"), F.lit(0)).cast(_MONEY).alias(c)
    return each.groupBy("delivered_on", F.col("p.branch_id").alias("branch_id")).agg(*[total(c) for c in parts])
