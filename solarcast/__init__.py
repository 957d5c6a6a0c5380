"""Day-ahead solar production forecasting for a fleet of sites, on PySpark."""

__version__ = "0.1.0"
