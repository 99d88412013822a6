"""Readers for tables and CSV files, and crash-safe writers for tables and models."""
