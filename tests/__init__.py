"""Tests for the buyodds library."""
