"""File-announcement events and the event-driven refresh."""
