"""The sales warehouse: constraints, dimension maintenance, audits and KPI reports."""
