"""Readers and writers for telemetry tables, CSV logs and job-managed tables."""
