"""Jobs for scoring with champion models and monitoring their performance in production."""
