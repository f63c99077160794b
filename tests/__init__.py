"""Tests for the dugout library."""
