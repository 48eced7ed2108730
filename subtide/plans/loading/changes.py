"""Apply the CRM's change data capture (CDC) feed to the customer table.

Changes are ordered by `changed_at`, then `update_id`, regardless of arrival order. A change with op 'delete'
removes the customer, and any other op contains the full updated row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct, to_date

from subtide.operators.frames import aggregate, union_all
from subtide.sources.schemas import CUSTOMER_DETAILS, CUSTOMERS
from subtide.storage.scratch import staged
from subtide.storage.warehouse import Warehouse

# Tracks the latest applied change version for each customer modified since the last full load.
VERSIONS_TABLE = "customer_versions"


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per customer, with `version` and `is_present` columns. `updates` may be a stream."""
    version = struct("changed_at", "update_id").alias("version")
    change = struct(
        version, (col("op") != "delete").alias("is_present"), *CUSTOMER_DETAILS
    )
    return aggregate(updates, ["customer_id"], newest=F.max(change)).select(
        "customer_id", "newest.*"
    )


def get_current_customers(versions: DataFrame) -> DataFrame:
    """Filter out deleted customers and select the customer table's columns."""
    return versions.filter("is_present").select(*CUSTOMERS.columns)


def merge_changes(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge any subset of the change feed into the stored customer table, writing only the affected customers.

    Deleted customers keep a tombstone in `VERSIONS_TABLE`, so an older change can't reinsert them.
    """
    incoming = get_latest_changes(updates)
    warehouse.declare(VERSIONS_TABLE, incoming.select("customer_id", "version"))
    stored_versions = warehouse.read(VERSIONS_TABLE).selectExpr(
        "customer_id", "version AS stored_version"
    )
    joined = incoming.join(stored_versions, "customer_id", "left")
    with staged(
        warehouse.spark,
        joined.filter("stored_version IS NULL OR version > stored_version"),
    ) as new_changes:
        warehouse.upsert(
            VERSIONS_TABLE,
            new_changes.select("customer_id", "version"),
            ["customer_id"],
        )
        warehouse.upsert(
            CUSTOMERS.name,
            new_changes.select(*CUSTOMERS.columns, "is_present"),
            ["customer_id"],
            "is_present",
        )
    warehouse.commit()


def build_plan_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's plan tier, using the last change of each day.

    `valid_from` is null for an interval already open at the time of the export, and `valid_to` is exclusive.
    """
    daily_states = aggregate(
        updates,
        ["customer_id", to_date("changed_at").alias("valid_from")],
        state="max_by(if(op = 'delete', NULL, struct(plan_tier)), struct(changed_at, update_id))",
    )
    timeline = union_all(
        [
            customers.selectExpr("customer_id", "struct(plan_tier) AS state"),
            daily_states,
        ]
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    transitions = timeline.withColumn("previous", lag("state").over(window)).filter(
        "NOT state <=> previous"
    )
    intervals = transitions.withColumns(
        {
            "version_no": count("state").over(window).cast("int"),
            "valid_to": lead("valid_from").over(window),
        }
    )
    return intervals.filter("state IS NOT NULL").select(
        "customer_id", "version_no", "state.plan_tier", "valid_from", "valid_to"
    )
