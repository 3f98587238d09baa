"""Stream sources, the stream runner and the streaming metric jobs."""
