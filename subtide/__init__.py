"""Subscription analytics on Spark: retention, unit economics, attribution, billing and churn risk."""
