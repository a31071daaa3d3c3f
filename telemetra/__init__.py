"""Telemetry analytics on Spark: clean, featurise, model and act on equipment and fleet data."""

from telemetra.session import local_session

__all__ = ["local_session"]
