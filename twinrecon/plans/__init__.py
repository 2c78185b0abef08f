"""Whole jobs: presence and value reconciliation, and running job specs."""

__all__ = [
]
