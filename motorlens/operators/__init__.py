"""Relational operators over listings and ad feeds, each a lazy DataFrame function."""
