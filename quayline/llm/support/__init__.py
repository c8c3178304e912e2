"""Shared utilities for corpus operators: Arrow UDFs, tokenization, file I/O, hash counts and connected components."""
