"""Dashboard datasets built from a cleaned ledger: star schema, KPIs, sliced measures and drill-downs."""
