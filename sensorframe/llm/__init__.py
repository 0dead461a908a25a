"""Operators that turn a web-scale text corpus into training data. The rest of the library does not depend on them."""
