"""The scheduled end-to-end pipeline."""
