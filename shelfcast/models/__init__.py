"""Regression models that are fitted, saved, loaded and applied as Spark jobs."""
