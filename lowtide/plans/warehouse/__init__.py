"""Catalog registration and reporting for the data layers."""
