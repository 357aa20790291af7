"""Runnable jobs over a tables folder, archive writers, reports and reference SQL."""
