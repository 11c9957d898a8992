"""Fit, time, score and record models on prepared splits."""
