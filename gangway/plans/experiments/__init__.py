"""Single holdout experiments and multi-trial experiment series."""
