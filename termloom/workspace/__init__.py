"""Job data on shared storage: tables, scratch directories and stage checkpoints."""
