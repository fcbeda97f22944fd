"""Prepare typed passenger data for modelling: cleaning, derived features, splits and encodings."""
