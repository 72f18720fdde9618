"""Readers and writers: archive tables, the landing folder, compressed dumps and the game store."""
