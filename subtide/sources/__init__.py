"""CRM table schemas, and readers for file and database sources."""
