"""Readers for the landing tables and for unbounded inputs."""
