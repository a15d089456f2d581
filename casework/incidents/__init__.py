"""Police extract analysis: cleaning, region clustering, hotspots and narrative topic modelling."""
