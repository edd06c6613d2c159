"""Structured Streaming over landing log files, with checkpointed, exactly-once sinks."""
