"""Ingestion, validation and incremental updates of CRM data in the warehouse."""
