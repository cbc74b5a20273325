"""Tests for the seafret library."""
