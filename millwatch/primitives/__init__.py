"""Ordered and grouped computations that stay parallel under heavy key skew."""
