"""Tests for the corpus operators. All texts, toxic examples and web pages are synthetic."""
