"""Reports, sketches and models for monitoring and sizing loads."""
