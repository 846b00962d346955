"""Economic indicators on Spark: from raw statistical exports to aligned panels, features and tier models."""

__version__ = "0.1.0"
