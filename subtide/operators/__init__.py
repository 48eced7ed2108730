"""Generic distributed operators that Spark does not provide, independent of subscription logic."""
