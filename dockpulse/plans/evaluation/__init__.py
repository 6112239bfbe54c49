"""Evaluation of served forecasts, overall and by slice."""
