"""CRM sync, billing repair and sales analytics for advertising sellers, on Apache Spark."""

__version__ = "0.1.0"
