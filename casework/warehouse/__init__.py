"""Build a star schema from stored records: cases, entity resolution, dimensions and facts."""
