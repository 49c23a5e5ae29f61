"""Runnable jobs over a folder of tables, and the stored tables they maintain."""
