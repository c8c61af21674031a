"""Plans: the warehouse models, reports, profiles, quality checks and predictive models."""
