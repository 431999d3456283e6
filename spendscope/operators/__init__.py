"""Analytics operators: DataFrame-to-DataFrame functions that can be chained with ``transform``."""
