"""Operators for preparing training text for language models: filtering, de-duplication, search and tokenisation."""
