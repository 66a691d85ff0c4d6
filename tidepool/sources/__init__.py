"""Readers: tables of a folder, the message log, landed text files and document collections."""
