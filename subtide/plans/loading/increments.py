"""Incrementally update each customer's revenue totals without rescanning the full log.

The log is split into batches by `recorded_at`. A ledger tracks the row count and checksum per file and batch,
and each batch's digest (count and checksum) is committed together with the totals. A run reads new or modified
files and compares digests. A batch with an unchanged digest is skipped, even if its files were reorganized.
A batch that has only gained files has their rows merged in. Any other batch is recomputed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from subtide.functions.events import recorded_before
from subtide.functions.numbers import money
from subtide.operators.frames import aggregate, union_all
from subtide.plans.totals import compute_revenue_totals
from subtide.sources.crm import FILE_METADATA_COLUMNS, Crm
from subtide.sources.schemas import REVENUE
from subtide.storage.scratch import materialize, staged
from subtide.storage.warehouse import Warehouse

TOTALS_TABLE = "customer_revenue_totals"
LEDGER_TABLE = "revenue_file_ledger"

# Partial totals per batch, used to recompute customer totals when a batch changes.
BATCH_TOTALS_TABLE = "batch_revenue_totals"

EMPTY_DIGEST = "0:0"


def get_processed_batches(warehouse: Warehouse) -> dict[str, str]:
    """Return each processed batch's digest, keyed by its end timestamp as a chronologically sortable string."""
    return warehouse.notes.setdefault("revenue_batch_digests", {})


def update_totals(warehouse: Warehouse, crm: Crm, batch_starts: Sequence[date]) -> None:
    """Update the totals to match a full recompute, starting a new batch on each date in `batch_starts`."""
    files = materialize(crm.files(REVENUE))
    processed_batches = get_processed_batches(warehouse)
    if not processed_batches:
        warehouse.drop(TOTALS_TABLE)
    warehouse.declare(TOTALS_TABLE, compute_revenue_totals(crm.revenue))
    warehouse.declare(
        LEDGER_TABLE,
        _build_file_ledger(files, crm.read_files(REVENUE, files.limit(0)), []),
    )

    unchanged_entries = warehouse.read(LEDGER_TABLE).join(
        files, FILE_METADATA_COLUMNS, "left_semi"
    )
    pending_files = materialize(
        files.join(unchanged_entries, FILE_METADATA_COLUMNS, "left_anti")
    )
    backlog = crm.read_files(REVENUE, pending_files)
    batch_ends = sorted(processed_batches)
    batch_ends += [
        end
        for end in _get_batch_ends(backlog, batch_starts)
        if not processed_batches or end > max(processed_batches)
    ]
    ledger = materialize(
        unchanged_entries.unionByName(
            _build_file_ledger(pending_files, backlog, batch_ends)
        )
    )
    unchanged_file_digests = _compute_batch_digests(unchanged_entries)
    all_file_digests = _compute_batch_digests(ledger)

    for batch_id, end in enumerate(batch_ends):
        stored_digest = processed_batches.get(end, EMPTY_DIGEST)
        current_digest = all_file_digests.get(batch_id, EMPTY_DIGEST)
        processed_batches[end] = current_digest
        if stored_digest == current_digest:
            continue
        if stored_digest == unchanged_file_digests.get(batch_id, EMPTY_DIGEST):
            _add_to_batch(
                warehouse, batch_id, backlog.filter(_in_batch(batch_id, batch_ends))
            )
        else:
            revenue = crm.read_files(REVENUE, ledger.filter(col("batch") == batch_id))
            _replace_batch(
                warehouse, batch_id, revenue.filter(_in_batch(batch_id, batch_ends))
            )
        warehouse.commit()
    warehouse.publish(LEDGER_TABLE, ledger)


def _get_batch_ends(backlog: DataFrame, batch_starts: Sequence[date]) -> list[str]:
    """Return the exclusive end timestamps of the backlog's batches; the last is just after its latest row."""
    last_end = backlog.selectExpr(
        "string(max(recorded_at) + INTERVAL 1 MICROSECOND)"
    ).first()[0]
    if last_end is None:
        return []
    boundaries = [f"{day} 00:00:00" for day in sorted(set(batch_starts))]
    return [*(boundary for boundary in boundaries if boundary < last_end), last_end]


def _in_batch(batch_id: int, batch_ends: Sequence[str]) -> Column:
    return recorded_before(batch_ends[batch_id]) & (
        ~recorded_before(batch_ends[batch_id - 1]) if batch_id else lit(True)
    )


def _batch_number(batch_ends: Sequence[str], offset: int = 0) -> Column:
    """Build an expression that finds a row's batch ID by binary search over `batch_ends`."""
    if len(batch_ends) <= 1:
        return lit(offset)
    mid = len(batch_ends) // 2
    left = _batch_number(batch_ends[:mid], offset)
    right = _batch_number(batch_ends[mid:], offset + mid)
    return when(recorded_before(batch_ends[mid - 1]), left).otherwise(right)


def _build_file_ledger(
    files: DataFrame, revenue: DataFrame, batch_ends: Sequence[str]
) -> DataFrame:
    """Compute the row count and checksum per file and batch. An empty file gets one entry with a null batch."""
    entries = aggregate(
        revenue,
        ["file_path", _batch_number(batch_ends).alias("batch")],
        row_count="count(*)",
        checksum=F.sum(xxhash64(*REVENUE.columns).cast("decimal(28,0)")),
    )
    return files.join(entries, "file_path", "left")


def _compute_batch_digests(ledger: DataFrame) -> dict[int, str]:
    return dict(
        aggregate(
            ledger, ["batch"], digest="sum(row_count) || ':' || sum(checksum)"
        ).collect()
    )


def _sum_partial_totals(partial_totals: Sequence[DataFrame]) -> DataFrame:
    return aggregate(
        union_all(partial_totals),
        ["customer_id"],
        total_revenue=money(F.sum("total_revenue")),
        payment_count="coalesce(sum(payment_count), 0)",
        first_payment_date="min(first_payment_date)",
        last_payment_date="max(last_payment_date)",
    )


def merge_totals(totals: DataFrame, increment: DataFrame) -> DataFrame:
    """Return updated totals for the customers in the stored table `increment`.

    Existing totals are semi-joined first. Spark broadcasts the IDs of a small batch, so unaffected customers
    are not shuffled.
    """
    return _sum_partial_totals(
        [totals.join(increment, "customer_id", "left_semi"), increment]
    )


def _add_to_batch(warehouse: Warehouse, batch_id: int, revenue: DataFrame) -> None:
    increment = warehouse.append(
        BATCH_TOTALS_TABLE,
        compute_revenue_totals(revenue).withColumn("batch", lit(batch_id)),
        partition_by="batch",
    )
    warehouse.upsert(
        TOTALS_TABLE,
        merge_totals(warehouse.read(TOTALS_TABLE), increment),
        ["customer_id"],
    )


def _replace_batch(warehouse: Warehouse, batch_id: int, revenue: DataFrame) -> None:
    """Recompute one batch, then re-aggregate across all batches for customers whose partial totals changed."""
    before = warehouse.read(BATCH_TOTALS_TABLE, partitions=[batch_id])
    warehouse.replace_partitions(
        BATCH_TOTALS_TABLE,
        compute_revenue_totals(revenue).withColumn("batch", lit(batch_id)),
        "batch",
        [batch_id],
    )
    after = warehouse.read(BATCH_TOTALS_TABLE, partitions=[batch_id])
    differences = before.exceptAll(after).union(after.exceptAll(before))
    with staged(
        warehouse.spark, differences.select("customer_id").distinct()
    ) as changed_ids:
        totals = _sum_partial_totals(
            [
                changed_ids,
                warehouse.read(BATCH_TOTALS_TABLE).join(
                    changed_ids, "customer_id", "left_semi"
                ),
            ]
        )
        warehouse.upsert(
            TOTALS_TABLE, totals, ["customer_id"], keep="payment_count > 0"
        )
