"""Operators for preparing training text: filtering, de-duplication, tokenising, sharding, search."""
