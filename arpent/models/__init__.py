"""Statistical models: price indices, valuations, imputation, clusters, forecasts and scores."""
