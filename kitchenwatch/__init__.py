"""Food-inspection analytics on Spark: from raw feed pages to a risk prediction per name."""

__version__ = "0.1.0"
