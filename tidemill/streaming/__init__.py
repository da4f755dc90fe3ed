"""Streaming query execution: options, settings, replay pacing, progress and job orchestration."""
