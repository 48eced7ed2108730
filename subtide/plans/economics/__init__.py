"""Unit economics: customer acquisition cost (CAC) and lifetime value (LTV)."""
