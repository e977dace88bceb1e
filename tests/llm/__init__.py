"""Tests for the corpus jobs. All texts, labels, pages and credentials are synthetic."""
