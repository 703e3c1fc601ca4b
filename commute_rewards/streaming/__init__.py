"""Streaming and incremental loading of the activity feed."""
