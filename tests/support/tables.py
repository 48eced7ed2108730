"""Build CRM exports from Python rows. All companies, ids and amounts are synthetic test data."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from subtide.sources.schemas import (
    CRM_TABLES,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    REVENUE,
    SUBSCRIPTIONS,
    TOUCHES,
    Table,
)

ALL_TABLES = (*CRM_TABLES, CUSTOMER_UPDATES)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(10,2)": Decimal,
}
DEFAULT_RECORDED_AT = "2023-01-01"

TIERS = (
    ["Starter"] * 5
    + ["Growth"] * 4
    + ["Enterprise"] * 3
    + ["starter", "Growth ", "", None]
)
CHANNELS = (
    ["Search"] * 4
    + ["Social"] * 3
    + ["Fair", "Fair", "Forum", "search", "Été", "", "Search > Social", None]
)
HOT_CUSTOMER = 7


def make_customer(
    customer_id, signup="2024-01-15", tier="Growth", churn=None, **overrides
):
    row = {
        "customer_id": customer_id,
        "company_name": f"Company {customer_id}",
        "industry": "Retail",
        "signup_date": signup,
    }
    return (
        row
        | {"plan_tier": tier, "is_churned": int(churn is not None), "churn_date": churn}
        | overrides
    )


def make_subscription(
    subscription_id,
    customer_id,
    event_date,
    mrr,
    event_type="new",
    tier="Growth",
    recorded=DEFAULT_RECORDED_AT,
):
    return dict(
        zip(
            SUBSCRIPTIONS.columns,
            (subscription_id, customer_id, event_type, event_date, mrr, tier, recorded),
        )
    )


def make_touch(
    touchpoint_id,
    customer_id,
    channel,
    event_date,
    cost=10,
    recorded=DEFAULT_RECORDED_AT,
):
    return dict(
        zip(
            TOUCHES.columns,
            (touchpoint_id, customer_id, channel, event_date, cost, recorded),
        )
    )


def make_payment(
    event_id,
    customer_id,
    event_date,
    amount=100,
    event_type="payment",
    recorded=DEFAULT_RECORDED_AT,
):
    return dict(
        zip(
            REVENUE.columns,
            (event_id, customer_id, event_date, amount, event_type, recorded),
        )
    )


def update(update_id, customer_id, changed_at, op="update", **attributes):
    values = (
        {"customer_id": customer_id}
        if op == "delete"
        else make_customer(customer_id, **attributes)
    )
    return {"update_id": update_id, "op": op, "changed_at": changed_at} | values


def to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Dates, timestamps and decimals may be given as strings."""

    def parse_value(value, dtype):
        return (
            PARSERS[dtype](str(value))
            if dtype in PARSERS and value is not None
            else value
        )

    def build_column(name, dtype):
        return pa.array(
            [parse_value(row.get(name), dtype) for row in rows], ARROW_TYPES[dtype]
        )

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.columns.items()}
    )


def add_file(data_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores dot-prefixed files, so a running stream can't read a partially written file.
    pq.write_table(to_arrow(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_export(data_dir: Path, **tables: list[dict]) -> str:
    """Write an export from rows keyed by table name and return its path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        add_file(data_dir, table, tables.pop(table.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def write_partitioned_export(data_dir: Path, **tables: list[dict]) -> str:
    """Write an export with event tables partitioned by date. The date is stored only in the partition path."""
    for table in ALL_TABLES:
        if table in (SUBSCRIPTIONS, TOUCHES, REVENUE):
            arrow_table = to_arrow(table, tables[table.name])
            pq.write_to_dataset(
                arrow_table,
                data_dir / f"{table.name}.parquet",
                partition_cols=[table.date_column],
            )
        else:
            add_file(data_dir, table, tables[table.name])
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability=0.05):
        return None if self.random() < null_probability else value

    def day(self, anchor_date=None):
        """Return a random date, usually near `anchor_date`, often on a month boundary, and rarely years out of range."""
        start = anchor_date or date(2023, 1, 1) + timedelta(days=self.randrange(560))
        day = start + timedelta(
            days=self.choice(
                [0, 0, 30, 60, 90, -1, -7, -14, -89, -90, self.randint(-100, 400)]
            )
        )
        random_value = self.random()
        if random_value < 0.15:
            return day.replace(day=1) - timedelta(days=self.randint(0, 1))
        return (
            day + timedelta(days=self.choice([-1100, 900]))
            if random_value > 0.98
            else day
        )

    def money(self):
        return self.maybe(
            self.choice(
                [0, 49, 49, 149, 149, -20, Decimal(self.randint(-500, 90_000)) / 100]
            )
        )

    def moment(self, day):
        return datetime.combine(day, time()) + timedelta(
            hours=self.choice([0, 0, 5, 24, 191, 192, 3000, -30])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 40
        return self.sample(rows, len(rows))


def make_messy_tables(
    seed: int = 0, size: int = 400, hot_rows: int = 2_500
) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, orphaned ids, negative amounts and skew on one hot customer key."""
    rng = _RandomDataGenerator(seed)
    signup_dates = {customer_id: rng.day() for customer_id in range(-3, size)}

    def generate_attributes(customer_id):
        churn = rng.maybe(rng.day(signup_dates[customer_id]), 0.6)
        is_churned = rng.choice([int(churn is not None)] * 8 + [None, 1, 2])
        industry = rng.choice(["Retail", "Media", "media", "", None])
        signup = (
            signup_dates[customer_id]
            if customer_id == HOT_CUSTOMER
            else rng.maybe(signup_dates[customer_id])
        )
        return {
            "signup": signup,
            "tier": rng.choice(TIERS),
            "churn": churn,
            "is_churned": is_churned,
            "industry": industry,
        }

    def generate_events(count, make_row):
        customer_ids = (
            rng.choices(list(signup_dates), k=count) + [HOT_CUSTOMER] * hot_rows
        )
        event_ids = rng.sample(range(-50, 3 * len(customer_ids)), len(customer_ids))
        days = [rng.day(signup_dates[customer_id]) for customer_id in customer_ids]
        rows = [
            make_row(event_id, rng.maybe(customer_id), rng.maybe(day), rng.moment(day))
            for event_id, customer_id, day in zip(event_ids, customer_ids, days)
        ]
        return rng.with_copies(rows)

    def generate_subscription(subscription_id, customer_id, event_date, recorded):
        event_type = rng.choice(
            ["new", "new", "upgrade", "downgrade", "cancellation", "Upgrade", None]
        )
        return make_subscription(
            subscription_id,
            customer_id,
            event_date,
            rng.money(),
            event_type,
            rng.choice(TIERS),
            recorded,
        )

    def generate_touch(touchpoint_id, customer_id, event_date, recorded):
        channel = rng.choice(CHANNELS)
        cost = {"Forum": 0, "Fair": 2_000, "": None}.get(channel, rng.money())
        return make_touch(
            touchpoint_id, customer_id, channel, event_date, cost, recorded
        )

    def generate_payment(event_id, customer_id, event_date, recorded):
        amount = rng.money()
        event_type = rng.choice(["payment"] * 8 + ["refund", "PAYMENT", None])
        return make_payment(
            event_id, customer_id, event_date, amount, event_type, recorded
        )

    def generate_update(update_id):
        customer_id = rng.choice(list(signup_dates))
        changed_at = rng.moment(date(2024, 7, rng.randint(1, 4)))
        op = rng.choice(["update", "update", "insert", "delete", "DELETE"])
        return update(
            update_id, customer_id, changed_at, op, **generate_attributes(customer_id)
        )

    customers = [
        make_customer(customer_id, **generate_attributes(customer_id))
        for customer_id in signup_dates
        if customer_id == HOT_CUSTOMER or rng.random() < 0.8
    ]
    return {
        CUSTOMERS.name: customers,
        SUBSCRIPTIONS.name: generate_events(3 * size, generate_subscription),
        TOUCHES.name: generate_events(4 * size, generate_touch),
        REVENUE.name: generate_events(4 * size, generate_payment),
        CUSTOMER_UPDATES.name: rng.with_copies(
            [generate_update(update_id) for update_id in range(2 * size)]
        ),
    }


def make_boundary_tables() -> dict[str, list[dict]]:
    """Build small tables with extreme ids and amounts, sentinel dates, and rows of mostly nulls."""
    min_id = -(2**63)
    max_id = 2**63 - 1
    max_amount = Decimal("99999999.99")
    cases = [
        (min_id, min_id, "1900-01-01", max_amount),
        (max_id, max_id, "9999-12-31", -max_amount),
        (1, min_id, "2024-06-30", max_amount),
        (2, max_id, "2024-06-30", Decimal("0.01")),
        (3, 0, "1969-12-31", 0),
        (4, None, None, None),
    ]
    special_chars = 'it\'s a "name"\n%/=\\ ' * 200
    return {
        CUSTOMERS.name: [
            make_customer(min_id, "1900-01-01", special_chars),
            make_customer(max_id, "9999-12-01", churn="9999-12-31"),
            make_customer(0, "2024-06-30", churn="1900-01-01"),
            make_customer(1, "2023-02-28", churn="2024-02-29"),
            {"customer_id": 2},
        ],
        SUBSCRIPTIONS.name: [make_subscription(*case) for case in cases],
        TOUCHES.name: [
            make_touch(touchpoint_id, customer_id, special_chars, day, amount)
            for touchpoint_id, customer_id, day, amount in cases
        ],
        REVENUE.name: [
            make_payment(*case, recorded=case[2] or "0001-01-01") for case in cases
        ],
        CUSTOMER_UPDATES.name: [
            update(max_id, min_id, "1900-01-01"),
            update(min_id, 1, "9999-12-31", "delete"),
        ],
    }
