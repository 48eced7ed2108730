"""Monthly recurring revenue (MRR), billing and payment reconciliation."""
