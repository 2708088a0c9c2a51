"""Sketches and sampling: low-cost approximations with known error bounds."""
