"""Readers of the audit tables, always with declared schemas."""
