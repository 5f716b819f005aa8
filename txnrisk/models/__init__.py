"""Fraud models: feature engineering, training, persistence, scoring and explainability."""
