"""Structured Streaming sources, the streaming queries and the telemetry job."""
