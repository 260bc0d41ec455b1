"""Structured Streaming versions of the ingestion and refinement: restartable
from checkpoints, with sinks that are idempotent per micro-batch."""
