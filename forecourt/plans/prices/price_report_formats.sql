SELECT unnest(['json', 'csv', 'parquet']) AS format, * FROM model_prices
