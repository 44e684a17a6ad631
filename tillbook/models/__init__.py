"""Forecasting, scoring and segmentation models. Forecasts are trained only on data dated before their cutoff."""
