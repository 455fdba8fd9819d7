"""Reusable DataFrame transformations that are resilient to data skew."""
