"""Column expressions for parsing exported values, numbering weeks and computing error metrics."""
