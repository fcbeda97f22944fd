"""Passenger data ingestion and export: synthetic data, CSV files and raw manifests."""
