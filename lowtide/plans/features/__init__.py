"""Jobs for feature engineering and feature selection."""
