"""Tests for the corpus operators. All texts, pages and labels they generate are synthetic."""
