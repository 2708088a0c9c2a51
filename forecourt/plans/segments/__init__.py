"""The segment report by city, model year and price band, and text analysis of descriptions."""
