"""Jobs for balance histories, distress flags, incidents and the training sample."""
