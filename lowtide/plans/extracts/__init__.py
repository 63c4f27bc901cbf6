"""Jobs for cleaning the bank's extracts and building client and loan views."""
