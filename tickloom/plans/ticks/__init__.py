"""Indicators, gap filling and quality checks on the tick history."""
