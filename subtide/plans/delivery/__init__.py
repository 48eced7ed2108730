"""End-to-end pipelines that deliver results to downstream systems: the dashboard and the CRM database."""
