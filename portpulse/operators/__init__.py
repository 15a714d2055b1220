"""DataFrame transformations for telemetry data, independent of storage paths."""
