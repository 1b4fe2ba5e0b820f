"""Structured Streaming jobs: archive delivery, hourly summaries, KPIs, de-duplication, scoring."""
