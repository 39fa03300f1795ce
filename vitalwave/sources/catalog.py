"""Nominal sample rates for recordings that lost their header."""

# In Hz, by signal.
DEFAULT_RATES = {"BVP": 64.0, "EDA": 4.0, "TEMP": 4.0, "HR": 1.0}
