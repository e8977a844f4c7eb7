"""Runnable jobs over a folder of tables, one function of (spark, base) per query."""
