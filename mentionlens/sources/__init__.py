"""Readers: Parquet tables, text-file archives, crawl lines, lexicons and watchlists."""
