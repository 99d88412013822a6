"""Structured Streaming jobs that incrementally update persisted tables and resume from checkpoints."""
