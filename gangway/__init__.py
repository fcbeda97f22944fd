"""Passenger-survival data preparation, modelling and evaluation on Apache Spark."""

__version__ = "0.1.0"
