"""Road-safety jobs: the star schema, its reports, audits, trends and models."""
