"""City-level market analysis: supply, price levels and similarity."""
