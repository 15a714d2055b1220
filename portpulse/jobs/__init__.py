"""Batch jobs that write results. Each is safe to rerun after an interruption at any point."""
