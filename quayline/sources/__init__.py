"""Readers, writers and decoders for the data warehouse's source systems."""
