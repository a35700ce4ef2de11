"""Structured Streaming jobs over advert crawl files as they land."""
