"""Structured Streaming versions of collect, rotation and reconcile."""
