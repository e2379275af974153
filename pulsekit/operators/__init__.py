"""Reports over users, events and payments, each a DataFrame function."""
