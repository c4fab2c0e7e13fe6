"""Training, tuning, evaluating and applying the match classifier."""
