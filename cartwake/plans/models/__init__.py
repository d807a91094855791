"""Models trained on stored events."""
