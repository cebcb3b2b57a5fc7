"""Readers: table folders, topic dumps, text logs, CSV, JSON, JDBC, HTTP."""
