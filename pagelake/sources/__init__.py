"""Page sources: stored crawl tables, file streams and HTTP."""
