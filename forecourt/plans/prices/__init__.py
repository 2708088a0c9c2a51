"""Price report by make and model, and related price analyses."""
