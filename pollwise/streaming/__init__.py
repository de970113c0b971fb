"""The poll feed as Structured Streaming queries."""
