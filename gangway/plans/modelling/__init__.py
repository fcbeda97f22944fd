"""Fitting, comparing and applying survival models."""
