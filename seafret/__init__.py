"""Weather-station analytics and fog forecasting on Apache Spark."""

__version__ = "0.1.0"
