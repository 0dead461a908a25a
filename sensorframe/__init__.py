"""Features, labels, models and evaluation for wearable-sensor health studies, on PySpark."""

__version__ = "0.1.0"
