"""User activity: cohorts, retention, and daily aggregates retained after the raw events expire."""
