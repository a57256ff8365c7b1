"""Models fitted on trades and bars: forecasting, clustering, anomaly scoring and market regime detection."""
