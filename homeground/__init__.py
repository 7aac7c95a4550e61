"""Small-area housing analytics on Apache Spark: roll-ups, polygon overlays and affordability maps."""

__version__ = "0.1.0"
