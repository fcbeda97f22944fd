"""Model evaluation based on predicted scores for labelled passengers."""
