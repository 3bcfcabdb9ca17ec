"""The library's dealings with its surroundings: the session, shared storage and threads."""
