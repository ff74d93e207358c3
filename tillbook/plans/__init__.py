"""Batch jobs that build, update and report on a warehouse. Each is safe to rerun after an interruption."""
