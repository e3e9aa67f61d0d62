"""Login replication: from an outbox table through a JSON topic to an analytics table."""
