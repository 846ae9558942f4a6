"""Read-only checks that detect drift between a replica and its source."""
