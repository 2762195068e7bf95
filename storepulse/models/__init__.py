"""Models that are trained, saved, applied and evaluated on Spark."""
