"""A single classifier for all symbols that predicts whether next month's mean close will rise."""
