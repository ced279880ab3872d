"""Crawl and load monitoring, and recrawl planning."""
