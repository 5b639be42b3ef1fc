"""Readers of landed files, feature tables, upserts and exports."""
