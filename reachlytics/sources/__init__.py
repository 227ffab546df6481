"""Readers, sinks and the shared folder jobs write to."""
