"""Structured Streaming jobs that process crawl files as they arrive.

Rows may be duplicated or arrive days late, so the jobs set no watermark and never evict state.
Each job stores its checkpoint next to its output and resumes from it on restart.
"""
