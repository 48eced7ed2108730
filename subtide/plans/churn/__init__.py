"""Churn risk: feature engineering, model training, scoring and validation."""
