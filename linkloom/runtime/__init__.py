"""Session settings, shared scratch storage and file system access."""
