"""Loyalty, offer, customer, sales and article reports built on the marts' business rules."""
