"""Weekly demand forecasts and delivery lead times for a retailer's warehouses, on Spark."""

__version__ = "0.3.0"
