"""Reusable distributed building blocks used by the plans."""
