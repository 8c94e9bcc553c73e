"""Readers of landed tables and raw files, and writers of result tables."""
