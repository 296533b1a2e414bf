"""Models trained on traffic to detect bots that fixed thresholds miss."""
