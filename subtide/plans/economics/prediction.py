"""Early LTV prediction: estimate a customer's first-year revenue from their first 90 days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from subtide.functions.numbers import money_or_zero, sum_money
from subtide.learning.linear import ridge_prediction
from subtide.operators.frames import aggregate
from subtide.settings import AS_OF
from subtide.storage.scratch import materialize

EARLY_DAYS = 90
YEAR_DAYS = 365


def early_revenue(
    customers: DataFrame, revenue: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute 90-day and first-year revenue (null if incomplete) for customers observed for at least 90 days."""
    eligible_customers = customers.filter(
        col("signup_date") <= as_of - timedelta(days=EARLY_DAYS)
    )
    daily_revenue = aggregate(
        revenue,
        ["customer_id", "event_date"],
        amount=sum_money("amount"),
        events="count(*)",
    )
    days_since_signup = datediff("event_date", "signup_date")
    is_early = days_since_signup.between(0, EARLY_DAYS - 1)
    is_first_year = days_since_signup.between(0, YEAR_DAYS - 1)
    has_full_year = col("signup_date") <= as_of - timedelta(days=YEAR_DAYS)
    return aggregate(
        eligible_customers.join(daily_revenue, "customer_id", "left"),
        ["customer_id", "signup_date"],
        early_revenue=money_or_zero(F.sum(when(is_early, col("amount")))),
        early_count=F.sum(when(is_early, col("events")).otherwise(0)),
        year_revenue=when(
            has_full_year, money_or_zero(F.sum(when(is_first_year, col("amount"))))
        ),
    ).drop("signup_date")


def predict_first_year(
    customers: DataFrame, revenue: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Extend `early_revenue` with a ridge regression prediction fitted on customers with a full first year."""
    features = materialize(early_revenue(customers, revenue, as_of))
    prediction = ridge_prediction(
        features, ["early_revenue", "early_count"], "year_revenue"
    )
    return features.withColumn("predicted_revenue", prediction)
