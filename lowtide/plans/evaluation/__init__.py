"""Jobs for evaluating the scores of previous training runs."""
