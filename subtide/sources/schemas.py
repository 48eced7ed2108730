"""Schemas for the CRM export tables and the risk score table written back to the CRM."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from subtide.settings import PLAN_TIERS, RISK_BANDS, SUBSCRIPTION_EVENTS


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the ID; in event logs, rows with the same ID are exact duplicates.

    `optional` lists the nullable columns, and `allowed` maps columns to their accepted values. These
    constraints are not enforced on read; the data quality checks count the rows that violate them.
    """

    name: str
    columns: dict[str, str]
    date_column: str | None = None
    money_column: str | None = None
    optional: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def check(self, actual_schema: StructType, file: str | None = None) -> None:
        """Raise `SchemaError` if the schema of the table, or of one `file`, has a missing column or type mismatch."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        errors = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise SchemaError(f"{file or self.name}: {'; '.join(errors)}")


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


CUSTOMER_DETAILS = {
    "company_name": "string",
    "industry": "string",
    "signup_date": "date",
    "plan_tier": "string",
    "is_churned": "int",
    "churn_date": "date",
}

CUSTOMERS = Table(
    "customers",
    {"customer_id": "bigint", **CUSTOMER_DETAILS},
    date_column="signup_date",
    optional=("churn_date",),
    allowed={"plan_tier": PLAN_TIERS},
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    {
        "subscription_id": "bigint",
        "customer_id": "bigint",
        "event_type": "string",
        "event_date": "date",
        "mrr_amount": "decimal(10,2)",
        "plan_tier": "string",
        "recorded_at": "timestamp_ntz",
    },
    date_column="event_date",
    money_column="mrr_amount",
    allowed={"plan_tier": PLAN_TIERS, "event_type": SUBSCRIPTION_EVENTS},
)

TOUCHES = Table(
    "marketing_touchpoints",
    {
        "touchpoint_id": "bigint",
        "customer_id": "bigint",
        "channel": "string",
        "touchpoint_date": "date",
        "cost": "decimal(10,2)",
        "recorded_at": "timestamp_ntz",
    },
    date_column="touchpoint_date",
    money_column="cost",
)

REVENUE = Table(
    "revenue_events",
    {
        "event_id": "bigint",
        "customer_id": "bigint",
        "event_date": "date",
        "amount": "decimal(10,2)",
        "event_type": "string",
        "recorded_at": "timestamp_ntz",
    },
    date_column="event_date",
    money_column="amount",
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    {
        "update_id": "bigint",
        "customer_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        **CUSTOMER_DETAILS,
    },
)

RISK_SCORES = Table(
    "churn_risk_scores",
    {
        "customer_id": "bigint",
        "churn_risk_score": "int",
        "risk_band": "string",
        "scored_date": "date",
    },
    date_column="scored_date",
    allowed={"risk_band": RISK_BANDS},
)

LOGS = (SUBSCRIPTIONS, TOUCHES, REVENUE)
CRM_TABLES = (CUSTOMERS, *LOGS)
