"""Models fitted to the stored readings: distributions, clustering, forecasting and missing data imputation."""
