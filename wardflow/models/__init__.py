"""Forecasting, risk scoring, clustering and pattern mining on the hospital network's data."""
