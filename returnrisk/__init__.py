"""Find abusive retail returns with Spark: history features, fraud models and review lists."""

__version__ = "0.1.0"
