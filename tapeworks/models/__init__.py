"""Forecasting, clustering and scoring models trained on trades."""
