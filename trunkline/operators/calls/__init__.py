"""Operators on call records and on the requests and pages that export them."""
