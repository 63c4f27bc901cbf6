"""Jobs for sampling data and for training, explaining and logging models."""
