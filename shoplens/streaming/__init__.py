"""Building blocks for streaming jobs: lifecycle management, event-time handling and restart-safe tables."""
