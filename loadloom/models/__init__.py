"""Forecasting models, fitted from partial sums that Spark aggregates over blocks of bounded size."""
