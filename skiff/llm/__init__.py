"""Operators that turn raw text into training data: clean, deduplicate, tokenise and format."""
