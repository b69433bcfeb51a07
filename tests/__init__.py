"""Tests for the quayside package."""
