"""Model training, scoring, saved bundles and model explanations."""
