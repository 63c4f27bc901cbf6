"""Jobs for scoring accounts and loading the scoring service's output."""
