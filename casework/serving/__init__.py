"""Export warehouse data and model results to downstream systems as serving tables and CSV."""
