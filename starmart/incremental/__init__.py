"""Jobs for incremental table updates and point-in-time queries."""
