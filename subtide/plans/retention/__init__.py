"""Customer retention and churn analysis."""
