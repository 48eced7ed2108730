"""Domain-agnostic model fitting. Fitted models are applied as column expressions."""
