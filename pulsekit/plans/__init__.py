"""Composite reports, the SQL form of the funnel, the report bundle and the runnable jobs."""
