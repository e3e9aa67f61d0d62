"""User accounts: applying update statements and recording the changes in a field-level audit log."""
