"""Models for forecasting and for detecting data quality issues that rule-based checks miss."""
