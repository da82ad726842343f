"""Batch jobs that update the lake, from ingestion to catalog registration."""
