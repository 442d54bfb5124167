"""Model fitting. Tasks compute partial sums, Spark aggregates them, and only small linear systems are solved."""
