-- Merging batches gives the report over all rows at once.
FROM model_prices
