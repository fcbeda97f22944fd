"""Reports on data quality and on how the columns relate to survival."""
