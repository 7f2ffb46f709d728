"""Cluster utilities for shared file systems, scratch tables and partitioning."""
