"""Forecasting with production models and evaluating the forecasts against actuals."""
