"""Forecasting, clustering and anomaly detection. Results are deterministic for a given input."""
