"""Tests for the rezone library."""
