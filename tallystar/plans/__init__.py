"""Sales plans: cleaning, star schema, checks, views, measures and reports."""
