"""Fraud classifiers and the shipment loss model, with their features, splits and metrics."""
