"""Model features derived from the daily corridor DataFrame using window functions."""
