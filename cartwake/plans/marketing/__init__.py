"""Traffic acquisition and marketing attribution reports."""
