"""DataFrame transforms: normalisers, checks, unions, gold model, KPIs, analytics and audits."""
