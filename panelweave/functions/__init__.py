"""Builders of Spark SQL expression strings for cells, delimited lines and wave labels."""
