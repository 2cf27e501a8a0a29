"""Statistical models for positions, signal decay, activity types and behavioural states."""
