"""Models trained on race position series, using Spark ML and plain aggregations."""
