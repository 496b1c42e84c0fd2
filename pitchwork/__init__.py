"""Football statistics on Spark: from saved pages, files and API responses to point forecasts."""
