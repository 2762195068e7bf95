"""Tests for the storepulse library."""
