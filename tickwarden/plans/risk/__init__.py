"""Risk profiles, surveillance, scores and models for accounts, orders and funds."""
