"""Data sources: recorded tables, file folders, sockets, message brokers and replays."""
