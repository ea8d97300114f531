"""Reusable DataFrame transformations: cleaning, ranking, reports, corrections and skew-resistant primitives."""
