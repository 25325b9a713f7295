"""Batch and streaming jobs that turn staff-training registrations into one reporting table."""

__version__ = "0.1.0"
