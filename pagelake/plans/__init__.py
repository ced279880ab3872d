"""The course catalogue pipeline: crawl a site in three hops and load the extracted data."""
