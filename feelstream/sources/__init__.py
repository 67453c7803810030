"""Readers for the message log, the users file and the training corpus (tables and streams)."""
