"""Models trained on the listings with MLlib."""
