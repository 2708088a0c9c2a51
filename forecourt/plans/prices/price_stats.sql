FROM model_prices
