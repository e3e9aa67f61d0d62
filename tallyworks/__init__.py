"""Spark jobs for a retail back office: sales, user activity, accounts, logins and files."""

__version__ = "0.1.0"
