"""Tests for the plyhouse library."""
