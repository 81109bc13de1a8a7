"""Structured Streaming jobs over the audit log and the stage history."""
