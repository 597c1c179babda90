"""Auction business logic, implemented as DataFrame transformations."""
