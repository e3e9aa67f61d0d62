"""Validate, filter, publish and archive sales files that arrive in a landing folder."""
