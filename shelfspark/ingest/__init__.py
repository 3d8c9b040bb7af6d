"""Ingestion of raw CSV files into typed tables."""
