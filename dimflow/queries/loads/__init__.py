"""Load queries for the customer dimension, history and snapshot tables."""
