"""simbill: load, analyse, price and audit mobile data usage with Spark."""

__version__ = "0.1.0"
