"""Readers for uploads, and storage for tables and results."""
