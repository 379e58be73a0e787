"""Structured Streaming versions of the staging loads and of both marts."""
