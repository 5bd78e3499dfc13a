"""Operators that turn crawled text, pages, vectors and chat logs into training data."""
