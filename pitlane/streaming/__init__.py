"""Structured Streaming jobs: results ingest with upserts, running lap means."""
