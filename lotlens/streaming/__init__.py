"""Tables updated incrementally by Structured Streaming while a crawl is running."""
