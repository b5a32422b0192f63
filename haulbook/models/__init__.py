"""Statistical models fitted on the history table: predictions, forecasts, usage profiles and anomaly scores."""
