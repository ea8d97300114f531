"""Models of grades and corrections: effect estimation, forecasting, risk, segmentation and editor anomaly detection."""
