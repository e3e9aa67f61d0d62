"""Identify, archive and report on the documents of dormant users."""
