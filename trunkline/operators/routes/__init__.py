"""Operators for SIP response counts and the pages they are scraped from."""
