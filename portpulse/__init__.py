"""Switch-port telemetry on Spark: derive rates, load status and traffic models from byte counters."""

__version__ = "0.1.0"
