"""Runnable jobs over a data folder, one per query, with the SQL that states their results."""
