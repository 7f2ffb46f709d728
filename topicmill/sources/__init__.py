"""Readers and decoders for comment dumps, message archives and the message log."""
