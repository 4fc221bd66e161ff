"""Named queries and end-to-end jobs over a folder of cohort tables."""
