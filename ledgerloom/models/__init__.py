"""Fitted and iterative models over the ledger and the warehouse."""
