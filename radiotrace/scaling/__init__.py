"""Skew-resistant primitives that produce exact results."""
