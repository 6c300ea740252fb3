"""Data quality: profiles of the raw data, and audits of rejected rows and the stored star schema."""
