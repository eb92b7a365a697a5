"""Customer-satisfaction analytics for an online marketplace, on Spark."""

__version__ = "0.1.0"
