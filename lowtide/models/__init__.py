"""Fitting, tuning, explaining, storing and applying the distress classifiers."""
