"""Readers for the raw comment export, the comment topic and benchmark files."""
