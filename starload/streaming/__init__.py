"""File-stream loaders built on Structured Streaming with checkpointed progress."""
