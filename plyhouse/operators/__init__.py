"""Batch operations on DataFrames, the game store and the landing folder."""
