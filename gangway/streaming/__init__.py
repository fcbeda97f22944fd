"""Structured Streaming jobs. Each can be stopped and resumed from the state in its own folder."""
