"""Profiling reports over the raw extracts and the clean tables.

These explain *why* rows change between layers: which keys repeat and how
their copies disagree, which date shapes and number spellings occur, which
case variants were merged, and which references dangle.  Each report is a
grouped aggregate; wide tables are unpivoted into ``(column, value)`` rows
only after they are cut down to the rows the report is about.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import date_from_key, date_shape, normalize_key, parse_date, parse_decimal, parse_int
from ledgerlake.operators.joins import skew_safe_join
from ledgerlake.plans import silver as silver_jobs
from ledgerlake.plans.questions import in_calendar
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import (
    CONFORMED_COLUMNS,
    DATE_COLUMNS,
    ENTITIES,
    ID_COLUMNS,
    ID_WIDTH,
    KEYS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    STATUS_WIDTH,
    TEXT_WIDTHS,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Largest repeated-key list that is broadcast; checked by counting it.
MAX_BROADCAST_KEYS = 500_000


def repeated_key_rows(raw: DataFrame, key: str) -> DataFrame:
    """Raw rows (with ``key_value``) whose normalised key occurs more than once.

    The repeated keys come from a key-only partial aggregate.  When there
    are at most ``MAX_BROADCAST_KEYS`` of them they are broadcast, so only
    the repeated rows are shuffled with all their columns; otherwise the
    semi join shuffles on the key.
    """
    keyed = raw.withColumn("key_value", normalize_key(key)).filter(F.col("key_value").isNotNull())
    repeated = keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("key_value")
    if repeated.count() <= MAX_BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    return keyed.join(repeated, "key_value", "left_semi")


def duplicate_key_listing(wh: Warehouse) -> DataFrame:
    """Normalised keys occurring in two or more raw rows, per extract.

    ``variant_count`` is the number of distinct raw rows (all columns, exact
    text) among them; 1 means the copies are exact repeats.
    """
    frames = []
    for entity in ENTITIES:
        per_variant = (
            repeated_key_rows(wh.bronze(entity), KEYS[entity])
            .groupBy("key_value", *RAW_COLUMNS[entity])
            .agg(F.count(F.lit(1)).alias("n"))
        )
        frames.append(
            per_variant.groupBy("key_value")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("variant_count"))
            .select(F.lit(entity).alias("table_name"), "key_value", "row_count", "variant_count")
        )
    return _union(frames)


def conflicting_duplicates(wh: Warehouse) -> DataFrame:
    """For repeated keys, each non-key column whose raw values disagree."""
    frames = []
    for entity in ("customers", "accounts", "transactions", "loans", "complaints"):
        others = [c for c in RAW_COLUMNS[entity] if c != KEYS[entity]]
        rows = repeated_key_rows(wh.bronze(entity), KEYS[entity])
        long = rows.unpivot("key_value", others, "column_name", "value")
        frames.append(
            long.groupBy("key_value", "column_name")
            .agg((F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"))
            .filter("distinct_values > 1")
            .select(F.lit(entity).alias("table_name"), "key_value", "column_name", "distinct_values")
        )
    return _union(frames)


def _raw_values(wh: Warehouse, columns: dict[str, tuple]) -> DataFrame:
    """``(table_name, column_name, value)`` for the named raw columns."""
    frames = []
    for entity, cols in columns.items():
        names = [c if isinstance(c, str) else c[0] for c in cols]
        if not names:
            continue
        frames.append(
            wh.bronze(entity)
            .unpivot([], names, "column_name", "value")
            .select(F.lit(entity).alias("table_name"), "column_name", "value")
        )
    return _union(frames)


def date_shape_profile(wh: Warehouse) -> DataFrame:
    """Counts of each accepted date shape, ``missing`` and ``unparsed`` per raw date column."""
    values = _raw_values(wh, DATE_COLUMNS)
    return values.groupBy("table_name", "column_name", date_shape("value").alias("shape")).agg(
        F.count(F.lit(1)).alias("value_count")
    )


def unparsed_value_report(wh: Warehouse) -> DataFrame:
    """Trimmed, non-blank raw values that do not parse as their column's type."""
    dates = _raw_values(wh, DATE_COLUMNS).withColumn("parsed_ok", parse_date("value").isNotNull())
    frames = [dates]
    for entity, cols in NUMERIC_COLUMNS.items():
        for name, dtype in cols:
            if dtype == "int":
                ok = parse_int(name).isNotNull()
            else:
                precision, scale = dtype[len("decimal(") : -1].split(",")
                ok = parse_decimal(name, int(precision), int(scale)).isNotNull()
            frames.append(
                wh.bronze(entity).select(
                    F.lit(entity).alias("table_name"), F.lit(name).alias("column_name"), F.col(name).alias("value"), ok.alias("parsed_ok")
                )
            )
    values = _union(frames).withColumn("raw_value", F.trim("value"))
    return (
        values.filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & ~F.col("parsed_ok"))
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def pre_conform_table(wh: Warehouse, entity: str) -> DataFrame:
    """A clean table after dedup, trimming and defaults, before CONFORM.

    These are the warehouse's stored staging rows, so no dedup is re-run.
    """
    return wh.prepared(entity)


def category_spelling_variants(wh: Warehouse) -> DataFrame:
    """Each trimmed spelling of a conformed column and the value it maps to."""
    frames = []
    for entity, cols in CONFORMED_COLUMNS.items():
        table = pre_conform_table(wh, entity)
        for c in cols:
            spellings = (
                table.filter(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("spelling"))
                .agg(F.count(F.lit(1)).alias("row_count"))
            )
            frames.append(
                spellings.withColumn("conformed_value", F.min("spelling").over(Window.partitionBy(F.lower("spelling")))).select(
                    F.lit(entity).alias("table_name"), F.lit(c).alias("column_name"), "conformed_value", "spelling", "row_count"
                )
            )
    return _union(frames)


# Foreign keys among the clean tables: (relation, child, column, parent, parent key).
RELATIONS = (
    ("accounts.customer_id", "accounts", "customer_id", "customers", "customer_id"),
    ("accounts.branch_id", "accounts", "branch_id", "branches", "branch_id"),
    ("transactions.account_id", "transactions", "account_id", "accounts", "account_id"),
    ("loans.customer_id", "loans", "customer_id", "customers", "customer_id"),
    ("complaints.customer_id", "complaints", "customer_id", "customers", "customer_id"),
    ("complaints.branch_id", "complaints", "branch_id", "branches", "branch_id"),
)


def referential_integrity_report(wh: Warehouse) -> DataFrame:
    """Missing and dangling references for every foreign key."""
    frames = []
    for relation, child, col, parent, pkey in RELATIONS:
        # One row per value, so that a value held by many rows does not burden the join.
        refs = wh.silver(child).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        ids = wh.silver(parent).select(F.col(pkey).alias("ref")).distinct().withColumn("_found", F.lit(True))
        flagged = refs.join(ids, "ref", "left")
        orphan = F.col("ref").isNotNull() & F.col("_found").isNull()
        frames.append(
            flagged.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_refs"),
                F.count_if(orphan).alias("distinct_orphan_ids"),
            ).select(F.lit(relation).alias("relation"), "*")
        )
    return _union(frames)


def transactions_outside_calendar(wh: Warehouse) -> DataFrame:
    """Fact transactions whose day is not in the calendar."""
    return (
        wh.fact_transactions.join(F.broadcast(wh.dim_date.select("DateKey")), "DateKey", "left_anti")
        .select("transaction_id", "DateKey", date_from_key("DateKey").alias("transaction_date"), "Amount")
    )


def branch_alias_groups(wh: Warehouse) -> DataFrame:
    """Branch names held by more than one branch id."""
    return (
        wh.silver("branches")
        .filter(F.col("branch_name").isNotNull())
        .groupBy("branch_name")
        .agg(
            F.array_sort(F.collect_list("branch_id")).alias("branch_ids"),
            F.count(F.lit(1)).alias("id_count"),
            F.array_sort(F.collect_set("region")).alias("regions"),
        )
        .filter("id_count > 1")
    )


def _in_calendar_months(wh: Warehouse) -> DataFrame:
    facts = in_calendar(wh, wh.fact_transactions)
    return facts.withColumns(
        {"Year": (F.col("DateKey") / 10000).cast("int"), "Month": ((F.col("DateKey") / 100).cast("int") % 100).cast("int")}
    )


def customer_monthly_activity(wh: Warehouse) -> DataFrame:
    """Per customer and month: count, amount and months since the previous active month."""
    monthly = (
        _in_calendar_months(wh)
        .filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("Amount").cast("decimal(28,2)").alias("total_amount"))
    )
    index = F.col("Year") * 12 + F.col("Month")
    w = Window.partitionBy("CustomerKey").orderBy("Year", "Month")
    return monthly.withColumn("months_since_previous", (index - F.lag(index).over(w)).cast("int"))


def channel_share_by_month(wh: Warehouse) -> DataFrame:
    """Each channel's share of its month's transaction count."""
    counts = (
        _in_calendar_months(wh)
        .groupBy("Year", "Month", "TransactionChannel")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    month_total = F.sum("transaction_count").over(Window.partitionBy("Year", "Month"))
    return counts.withColumn("share_of_month", F.col("transaction_count").cast("double") / month_total.cast("double"))


def approx_distinct_customers_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct transacting customers per month."""
    return (
        _in_calendar_months(wh)
        .filter(F.col("CustomerKey").isNotNull())
        .groupBy("Year", "Month")
        .agg(F.approx_count_distinct("CustomerKey", rsd).alias("approx_customers"))
    )


def transaction_amount_quantiles_by_channel(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per channel.

    ``percentile_approx`` keeps a mergeable summary per partition, so a
    channel holding a third of the rows is still combined map-side; with
    ``accuracy`` 10000 the rank error is below n/10000.
    """
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    return (
        wh.fact_transactions.filter(F.col("Amount").isNotNull())
        .groupBy("TransactionChannel")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("TransactionChannel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def customer_identity_clusters(wh: Warehouse) -> DataFrame:
    """Customers linked through a shared valid email address.

    A customer carries one email, so the link graph is a union of cliques,
    one per lower-cased address, and its connected components are exactly
    the address groups; no iterative propagation is needed.  The group
    statistics are a partial aggregate and are joined back through salted
    buckets, so one address shared by many ids stays balanced.
    """
    linked = (
        wh.silver("customers")
        .filter(F.col("is_email_valid") & F.col("email").isNotNull())
        .select("customer_id", F.lower("email").alias("_address"))
    )
    groups = (
        linked.groupBy("_address")
        .agg(F.min("customer_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
        .filter("cluster_size > 1")
    )
    return skew_safe_join(linked, groups, "_address", "inner").select("customer_id", "cluster_id", "cluster_size")


def declared_widths(entity: str, table: DataFrame) -> dict[str, int]:
    """Declared width of each text column of a clean table."""
    widths = {c: ID_WIDTH for c in table.columns if c in ID_COLUMNS}
    return widths | {c: w for c, w in TEXT_WIDTHS.items() if c in table.columns}


def too_long_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every text value of the clean ``tables`` with more characters than its column's declared width.

    One narrow pass over each table: columns are tested side by side and only
    offending values become rows.
    """
    frames = []
    for entity, table in tables.items():
        widths = declared_widths(entity, table) | ({"account_status": STATUS_WIDTH} if entity == "accounts" else {})
        values = [
            F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("declared_width"), F.length(c).alias("value_length")))
            for c, w in widths.items()
        ]
        found = table.select(F.col(KEYS[entity]).alias("key_value"), F.explode(F.array_compact(F.array(*values))).alias("v"))
        frames.append(found.select(F.lit(entity).alias("table_name"), "key_value", "v.*"))
    return _union(frames)


def validate_clean_tables(wh: Warehouse) -> DataFrame:
    """Schema, key and width checks on clean tables built without dedup."""
    frames = []
    for entity in ENTITIES:
        clean = silver_jobs.CLEANERS[entity](wh.bronze(entity), wh.loaded_at)
        key = KEYS[entity]
        widths = declared_widths(entity, clean)
        too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(F.trim(c)) > w, F.lit(False)) for c, w in widths.items()])
        stats = clean.agg(
            F.count_if(F.col(key).isNull()).alias("null_key"),
            (F.count(key) - F.count_distinct(key)).alias("duplicate_key"),
            F.count_if(too_long).alias("too_long"),
        )
        frames.append(
            stats.unpivot([], ["null_key", "duplicate_key", "too_long"], "check_name", "violations").select(
                F.lit(entity).alias("table_name"),
                "check_name",
                F.col("violations").cast("bigint").alias("violations"),
                (F.col("violations") == 0).alias("passed"),
            )
        )
    return _union(frames)
