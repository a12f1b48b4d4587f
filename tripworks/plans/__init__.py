"""Composed dataflows and the named jobs built from the operators."""
