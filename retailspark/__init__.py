"""Retail decision support on Spark: sales panels, product classification, forecasts and risk scores."""

__version__ = "0.1.0"
