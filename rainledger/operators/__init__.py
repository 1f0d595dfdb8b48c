"""DataFrame-in, DataFrame-out operators: observations, rollups, analyses, orders, inventory,
constraints and regression."""
