"""Structured Streaming jobs: snapshot refresh and late-data-safe activity sessions."""
