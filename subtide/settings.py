"""Business defaults shared across analyses."""

from datetime import date

# Default as-of date for customer metrics; jobs can override it.
AS_OF = date(2024, 6, 30)

# Start date for full-history reports.
HISTORY_START = date(2023, 1, 1)

# Available plan tiers, cheapest first.
PLAN_TIERS = ("Starter", "Growth", "Enterprise")

# Subscription event types, and the subset that changes an active plan.
SUBSCRIPTION_EVENTS = ("new", "upgrade", "downgrade", "cancellation")
PLAN_CHANGES = ("upgrade", "downgrade")

# Churn risk bands, and the inclusive upper score bounds for Low and Medium.
RISK_BANDS = ("Low", "Medium", "High")
BAND_LIMITS = (30, 60)

# Billing cycle length, also used as the month length for tenure in the churn model.
BILLING_DAYS = 30

# Distinct-count sketches have 2^14 registers, which gives a standard error of 0.8%.
SKETCH_BITS = 14
