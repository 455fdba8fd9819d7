"""Readers, writers and directory-backed table stores."""
