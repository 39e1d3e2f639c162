"""Tests for the text operators. All texts, dialogues and insults are synthetic test data."""
