-- The stream ends at the report over all rows at once.
FROM model_prices
