"""Operators for messaging campaigns, from portal page parsing to billing history."""
